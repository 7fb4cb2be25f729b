-- Second write of an overwritten folder table.
SELECT trim(evnt_id, ' ') AS evnt_id, trim(pol_nbr, ' ') AS pol_nbr, src_batch_id FROM pol_evnt_stg WHERE src_batch_id BETWEEN 2024030500 AND 2024030523
