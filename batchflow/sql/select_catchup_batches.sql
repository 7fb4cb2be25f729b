-- Unfinished incremental batches inserted in May and June 2024.
SELECT load_batch_id, stage_load_ts, insert_timestamp, min_max_src_batch_id FROM (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND NOT contains(load_batch_id, 'hist')
  AND year(insert_timestamp AT TIME ZONE 'UTC') = 2024 AND month(insert_timestamp AT TIME ZONE 'UTC') IN (5, 6))
