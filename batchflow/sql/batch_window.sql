-- Window and batch count per load type.
SELECT 'hist' AS load_type, CAST(COALESCE(list_min(arg_min(min_max_src_batch_id, (insert_timestamp, load_batch_id))), 0) AS INTEGER) AS lo,
  CAST(COALESCE(list_max(arg_max(min_max_src_batch_id, (insert_timestamp, load_batch_id))), 0) AS INTEGER) AS hi,
  CAST(count(*) AS INTEGER) AS batch_count, count(*) = 0 AS no_batch FROM (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND contains(load_batch_id, 'hist') AND regexp_matches(load_batch_id, '^\d{4}') AND CAST(substr(load_batch_id, 1, 4) AS INTEGER) >= 2016
ORDER BY CAST(substr(load_batch_id, 1, 4) AS INTEGER), insert_timestamp, load_batch_id, stage_load_ts NULLS LAST LIMIT 1)
UNION ALL SELECT 'incr' AS load_type, CAST(COALESCE(list_min(arg_min(min_max_src_batch_id, (insert_timestamp, load_batch_id))), 0) AS INTEGER) AS lo,
  CAST(COALESCE(list_max(arg_max(min_max_src_batch_id, (insert_timestamp, load_batch_id))), 0) AS INTEGER) AS hi,
  CAST(count(*) AS INTEGER) AS batch_count, count(*) = 0 AS no_batch FROM (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND NOT contains(load_batch_id, 'hist') ORDER BY insert_timestamp, load_batch_id, stage_load_ts NULLS LAST LIMIT 1)
UNION ALL SELECT 'catchup' AS load_type, CAST(COALESCE(list_min(arg_min(min_max_src_batch_id, (insert_timestamp, load_batch_id))), 0) AS INTEGER) AS lo,
  CAST(COALESCE(list_max(arg_max(min_max_src_batch_id, (insert_timestamp, load_batch_id))), 0) AS INTEGER) AS hi,
  CAST(count(*) AS INTEGER) AS batch_count, count(*) = 0 AS no_batch FROM (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND NOT contains(load_batch_id, 'hist')
  AND year(insert_timestamp AT TIME ZONE 'UTC') = 2024 AND month(insert_timestamp AT TIME ZONE 'UTC') IN (5, 6))
