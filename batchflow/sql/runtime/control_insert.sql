-- Control table after adding 20240701_incr, without insert and update times.
SELECT * EXCLUDE (insert_timestamp, update_timestamp) FROM batch_control
WHERE NOT (stage_load_ts = TIMESTAMPTZ '2024-07-02 01:00:00+00' AND load_batch_id = '20240701_incr')
UNION ALL SELECT 'pas1', 'Y', 'N', 'N', '20240701_incr', NULL, NULL, TIMESTAMPTZ '2024-07-02 01:00:00+00', [2024070100, 2024070123]
