-- Event values that typing turned into null.
WITH t AS (
  SELECT evnt_id AS id, src_batch_id AS b, evnt_dt, trans_eff_ts, prem_amt,
    CAST(COALESCE(CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(evnt_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(evnt_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(evnt_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS t_dt, timezone('UTC', COALESCE(CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}/\d{2}/\d{2}') THEN try_strptime(trans_eff_ts, '%Y/%m/%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4}') THEN try_strptime(trans_eff_ts, '%m-%d-%Y') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d %H:%M:%S.%g') END)) AS t_ts, CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END AS t_amt FROM pol_evnt_stg)
SELECT id AS evnt_id, b AS src_batch_id, 'evnt_dt' AS column_name, evnt_dt AS raw_value, 'date' AS target_type FROM t WHERE evnt_dt IS NOT NULL AND t_dt IS NULL
UNION ALL SELECT id, b, 'trans_eff_ts', trans_eff_ts, 'timestamp' FROM t WHERE trans_eff_ts IS NOT NULL AND t_ts IS NULL
UNION ALL SELECT id, b, 'prem_amt', prem_amt, 'decimal(18,2)' FROM t WHERE prem_amt IS NOT NULL AND t_amt IS NULL
