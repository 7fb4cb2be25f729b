-- Event policy numbers without any staged policy version.
SELECT trim(pol_nbr, ' ') AS pol_nbr, count(*) AS events, min(src_batch_id) AS first_batch_id, max(src_batch_id) AS last_batch_id
FROM pol_evnt_stg WHERE pol_nbr IS NOT NULL AND trim(pol_nbr, ' ') NOT IN (SELECT trim(pol_nbr, ' ') FROM pol_stg WHERE pol_nbr IS NOT NULL)
GROUP BY 1
