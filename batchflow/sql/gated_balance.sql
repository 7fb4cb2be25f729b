-- Layer balance when the flag in force is exactly ENABLED.
WITH s AS (SELECT src_batch_id, count(*) AS n, sum(CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END) AS p FROM pol_evnt_stg
  WHERE src_batch_id BETWEEN 2024010100 AND 2024033123 AND trim(evnt_id, ' ') IS NOT NULL AND trim(pol_nbr, ' ') IS NOT NULL GROUP BY 1),
l AS (SELECT src_batch_id, count(*) AS n, sum(prem_amt) AS p FROM pol_evnt_load WHERE src_batch_id BETWEEN 2024010100 AND 2024033123 GROUP BY 1)
SELECT COALESCE(s.src_batch_id, l.src_batch_id) AS src_batch_id, COALESCE(s.n, 0) AS stage_rows, CAST(COALESCE(s.p, 0) AS DECIMAL(38,2)) AS stage_prem,
  COALESCE(l.n, 0) AS load_rows, CAST(COALESCE(l.p, 0) AS DECIMAL(38,2)) AS load_prem, COALESCE(s.n, 0) - COALESCE(l.n, 0) AS row_diff,
  CAST(COALESCE(s.p, 0) - COALESCE(l.p, 0) AS DECIMAL(38,2)) AS prem_diff
FROM s FULL OUTER JOIN l ON s.src_batch_id = l.src_batch_id
WHERE (SELECT bnr_flag FROM run_flag ORDER BY set_ts DESC LIMIT 1) = 'ENABLED'
