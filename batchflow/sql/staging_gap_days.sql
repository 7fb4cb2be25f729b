-- Days without incremental staged events inside the incremental span.
WITH d AS (SELECT DISTINCT CAST(strptime(CAST(src_batch_id // 100 AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM pol_evnt_stg WHERE src_batch_id % 100 <> 99)
SELECT CAST(g AS DATE) AS gap_date FROM (SELECT unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS g FROM d)
WHERE CAST(g AS DATE) NOT IN (SELECT day FROM d)
