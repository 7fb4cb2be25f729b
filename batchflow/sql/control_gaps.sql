-- Staged rows by batch id that no load_batch_id's window covers, or more than one.
WITH t AS (SELECT 'pol_evnt_stg' AS table_name, src_batch_id, count(*) AS rows FROM pol_evnt_stg GROUP BY src_batch_id
  UNION ALL SELECT 'pol_stg' AS table_name, src_batch_id, count(*) AS rows FROM pol_stg GROUP BY src_batch_id
  UNION ALL SELECT 'pol_prdct_ln_stg' AS table_name, src_batch_id, count(*) AS rows FROM pol_prdct_ln_stg GROUP BY src_batch_id
  UNION ALL SELECT 'pol_risk_geo_loc_stg' AS table_name, src_batch_id, count(*) AS rows FROM pol_risk_geo_loc_stg GROUP BY src_batch_id
  UNION ALL SELECT 'pty_role_stg' AS table_name, src_batch_id, count(*) AS rows FROM pty_role_stg GROUP BY src_batch_id)
SELECT t.table_name, t.src_batch_id, CASE WHEN count(c.load_batch_id) = 0 THEN 'never_loaded' ELSE 'loaded_twice' END AS problem,
  count(DISTINCT c.load_batch_id) AS batches, any_value(t.rows) AS rows
FROM t LEFT JOIN batch_control c
  ON t.src_batch_id BETWEEN list_min(c.min_max_src_batch_id) AND list_max(c.min_max_src_batch_id)
GROUP BY t.table_name, t.src_batch_id HAVING count(DISTINCT c.load_batch_id) <> 1
