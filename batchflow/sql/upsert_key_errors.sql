-- Null and repeated event ids of the window.
SELECT 'null_key' AS problem, NULL::VARCHAR AS evnt_id, count(*) AS rows FROM pol_evnt_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023 AND evnt_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'duplicate_key', evnt_id, count(*) FROM pol_evnt_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023 AND evnt_id IS NOT NULL GROUP BY evnt_id HAVING count(*) > 1
