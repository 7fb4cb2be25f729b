-- Batch date and hourly batch id of each landed record (null parts give null ids).
WITH p AS (
  SELECT *,
    year || '-' || (CASE WHEN length(month) < 2 THEN lpad(month, 2, '0') ELSE month END)
         || '-' || (CASE WHEN length(day) < 2 THEN lpad(day, 2, '0') ELSE day END) AS temp_batch_date,
    CASE WHEN length(hour) < 2 THEN lpad(hour, 2, '0') ELSE hour END AS temp_hour
  FROM pol_evnt_landing
), d AS (
  SELECT *, CASE WHEN regexp_full_match(temp_batch_date, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(temp_batch_date, '%Y-%m-%d') AS DATE) END AS src_batch_date
  FROM p
)
SELECT evnt_id, src_file, ingest_ts, year, month, day, hour, temp_batch_date, temp_hour, src_batch_date,
       CASE WHEN regexp_full_match(temp_hour, '\d{2}')
            THEN TRY_CAST(strftime(src_batch_date, '%Y%m%d') || temp_hour AS INTEGER) END AS src_batch_id
FROM d
