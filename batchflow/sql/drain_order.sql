-- First nine incremental batches of a drain, in order.
WITH e AS (SELECT * FROM batch_control WHERE stage_completion_flag = 'Y' AND transformation_completion_flag = 'N' AND refine_completion_flag = 'N' AND NOT contains(load_batch_id, 'hist')),
f AS (SELECT * EXCLUDE (rn) FROM (SELECT load_batch_id, stage_load_ts, insert_timestamp,
  row_number() OVER (PARTITION BY load_batch_id ORDER BY insert_timestamp, stage_load_ts NULLS LAST) AS rn FROM e) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY insert_timestamp, load_batch_id) AS INTEGER) AS rank, load_batch_id, stage_load_ts, insert_timestamp
FROM f QUALIFY rank <= 9
