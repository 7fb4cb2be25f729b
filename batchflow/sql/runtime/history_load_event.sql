-- Rows the next history event run appends, without load_ts.
WITH sel AS (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND contains(load_batch_id, 'hist') AND regexp_matches(load_batch_id, '^\d{4}') AND CAST(substr(load_batch_id, 1, 4) AS INTEGER) >= 2016
ORDER BY CAST(substr(load_batch_id, 1, 4) AS INTEGER), insert_timestamp, load_batch_id, stage_load_ts NULLS LAST LIMIT 1), w AS (SELECT list_min(arg_min(min_max_src_batch_id, (insert_timestamp, load_batch_id))) AS lo,
  list_max(arg_max(min_max_src_batch_id, (insert_timestamp, load_batch_id))) AS hi FROM sel)
SELECT e.evnt_id, e.pol_nbr, COALESCE(c.code, 'UNK') AS evnt_type_cd, e.evnt_dt, e.trans_eff_ts, e.prem_amt, e.pty_id,
  e.agent_cd, e.evnt_desc, e.src_batch_id
FROM (SELECT trim(evnt_id, ' ') AS evnt_id, trim(pol_nbr, ' ') AS pol_nbr, trim(evnt_type_cd, ' ') AS evnt_type_cd,
  CAST(COALESCE(CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(evnt_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(evnt_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(evnt_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS evnt_dt,
  timezone('UTC', COALESCE(CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}/\d{2}/\d{2}') THEN try_strptime(trans_eff_ts, '%Y/%m/%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4}') THEN try_strptime(trans_eff_ts, '%m-%d-%Y') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d %H:%M:%S.%g') END)) AS trans_eff_ts,
  CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END AS prem_amt, pty_id, trim(agent_cd, ' ') AS agent_cd, trim(evnt_desc, ' ') AS evnt_desc,
  trim(src_sys_cd, ' ') AS src_sys_cd, src_batch_id, src_batch_date FROM pol_evnt_stg WHERE src_batch_id BETWEEN (SELECT lo FROM w) AND (SELECT hi FROM w)) e LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'evnt_type' GROUP BY raw_value) c ON e.evnt_type_cd = c.raw_value
WHERE e.evnt_id IS NOT NULL AND e.pol_nbr IS NOT NULL
