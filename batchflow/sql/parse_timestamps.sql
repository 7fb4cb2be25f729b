-- Transaction time text by the first matching layout, as a UTC timestamp.
SELECT evnt_id, src_batch_id, trans_eff_ts AS trans_eff_ts_raw, timezone('UTC', COALESCE(
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%d-%m-%Y %H:%M:%S') END,
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%dT%H:%M:%S') END,
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}/\d{2}/\d{2}') THEN try_strptime(trans_eff_ts, '%Y/%m/%d') END,
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4}') THEN try_strptime(trans_eff_ts, '%m-%d-%Y') END,
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y.%m.%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d %H:%M:%S.%g') END
)) AS trans_eff_ts
FROM pol_evnt_stg
