-- Control table after a stage-to-load failure of the catch-up batches, without update times.
WITH ids AS (SELECT DISTINCT load_batch_id FROM (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND NOT contains(load_batch_id, 'hist')
  AND year(insert_timestamp AT TIME ZONE 'UTC') = 2024 AND month(insert_timestamp AT TIME ZONE 'UTC') IN (5, 6)))
SELECT source,
  CASE WHEN load_batch_id IN (SELECT load_batch_id FROM ids) THEN 'N' ELSE stage_completion_flag END AS stage_completion_flag,
  CASE WHEN load_batch_id IN (SELECT load_batch_id FROM ids) THEN 'N' ELSE transformation_completion_flag END AS transformation_completion_flag,
  CASE WHEN load_batch_id IN (SELECT load_batch_id FROM ids) THEN 'N' ELSE refine_completion_flag END AS refine_completion_flag,
  load_batch_id, batch_number, insert_timestamp,
  CASE WHEN load_batch_id IN (SELECT load_batch_id FROM ids) THEN concat_ws(' ', NULLIF(error_details, ''), 'Main Code Failed') ELSE error_details END AS error_details,
  stage_load_ts, min_max_src_batch_id
FROM batch_control
