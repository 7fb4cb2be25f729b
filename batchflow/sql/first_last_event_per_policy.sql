-- First and last staged event per policy.
SELECT pol_nbr, min((src_batch_id, evnt_id))[2] AS first_evnt_id, min(src_batch_id) AS first_batch_id,
  max((src_batch_id, evnt_id))[2] AS last_evnt_id, max(src_batch_id) AS last_batch_id, count(*) AS events
FROM pol_evnt_stg WHERE pol_nbr IS NOT NULL AND evnt_id IS NOT NULL GROUP BY pol_nbr
