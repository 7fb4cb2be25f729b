-- Next incremental batch.
SELECT load_batch_id, stage_load_ts, insert_timestamp, min_max_src_batch_id FROM batch_control
WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND NOT contains(load_batch_id, 'hist') ORDER BY insert_timestamp, load_batch_id, stage_load_ts NULLS LAST LIMIT 1
