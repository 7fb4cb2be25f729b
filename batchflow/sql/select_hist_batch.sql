-- Next history batch.
SELECT load_batch_id, stage_load_ts, insert_timestamp, min_max_src_batch_id FROM batch_control
WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND contains(load_batch_id, 'hist') AND regexp_matches(load_batch_id, '^\d{4}') AND CAST(substr(load_batch_id, 1, 4) AS INTEGER) >= 2016
ORDER BY CAST(substr(load_batch_id, 1, 4) AS INTEGER), insert_timestamp, load_batch_id, stage_load_ts NULLS LAST LIMIT 1
