-- Driving event rows per control row's window.
WITH c AS (SELECT *, list_min(min_max_src_batch_id) AS lo, list_max(min_max_src_batch_id) AS hi FROM batch_control),
b AS (SELECT src_batch_id, count(*) AS n FROM pol_evnt_stg GROUP BY 1)
SELECT c.source, c.load_batch_id, c.stage_load_ts, c.lo, c.hi,
  (SELECT COALESCE(sum(n), 0) FROM b WHERE b.src_batch_id BETWEEN c.lo AND c.hi)::BIGINT AS driving_rows,
  CASE WHEN (SELECT COALESCE(sum(n), 0) FROM b WHERE b.src_batch_id BETWEEN c.lo AND c.hi) = 0 THEN 'no_data' ELSE 'data' END AS outcome
FROM c
