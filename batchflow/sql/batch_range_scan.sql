-- Driving events of window [2024030400, 2024031023].
SELECT * FROM pol_evnt_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023
