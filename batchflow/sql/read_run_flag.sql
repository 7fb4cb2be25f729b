-- Flag in force and whether the balance check runs.
SELECT f.bnr_flag, CASE WHEN f.bnr_flag = 'ENABLED' THEN 'Yes' ELSE 'No' END AS bnr_check
FROM (SELECT 1) d LEFT JOIN (SELECT bnr_flag FROM run_flag ORDER BY set_ts DESC LIMIT 1) f ON true
