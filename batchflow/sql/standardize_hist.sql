-- Batch date and history batch id (hour 99) of each landed record.
WITH p AS (
  SELECT *,
    year || '-' || (CASE WHEN length(month) < 2 THEN lpad(month, 2, '0') ELSE month END)
         || '-' || (CASE WHEN length(day) < 2 THEN lpad(day, 2, '0') ELSE day END) AS temp_batch_date,
    '99' AS temp_hour
  FROM pol_evnt_landing
), d AS (
  SELECT *, CASE WHEN regexp_full_match(temp_batch_date, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(temp_batch_date, '%Y-%m-%d') AS DATE) END AS src_batch_date
  FROM p
)
SELECT evnt_id, src_file, ingest_ts, year, month, day, hour, temp_batch_date, temp_hour, src_batch_date,
       TRY_CAST(strftime(src_batch_date, '%Y%m%d') || temp_hour AS INTEGER) AS src_batch_id
FROM d
