-- Event load rows outside the window.
SELECT * FROM pol_evnt_load WHERE NOT (src_batch_id BETWEEN 2024030400 AND 2024031023)
