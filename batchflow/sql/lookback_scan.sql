-- Policy versions from 2022-01-01 00h to the window end.
SELECT * FROM pol_stg WHERE src_batch_id BETWEEN 2022010100 AND 2024031023
