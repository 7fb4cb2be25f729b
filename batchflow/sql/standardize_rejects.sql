-- Landed records without an incremental batch id, with the reason.
WITH p AS (
  SELECT *,
    year || '-' || (CASE WHEN length(month) < 2 THEN lpad(month, 2, '0') ELSE month END)
         || '-' || (CASE WHEN length(day) < 2 THEN lpad(day, 2, '0') ELSE day END) AS tdate
  FROM pol_evnt_landing
)
SELECT evnt_id, src_file, ingest_ts, year, month, day, hour,
  CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL THEN 'missing_part'
       WHEN NOT regexp_full_match(tdate, '\d{4}-\d{2}-\d{2}') OR try_strptime(tdate, '%Y-%m-%d') IS NULL THEN 'invalid_date'
       ELSE 'invalid_hour' END AS reason
FROM p
WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
   OR NOT regexp_full_match(tdate, '\d{4}-\d{2}-\d{2}') OR try_strptime(tdate, '%Y-%m-%d') IS NULL
   OR NOT regexp_full_match(CASE WHEN length(hour) < 2 THEN lpad(hour, 2, '0') ELSE hour END, '\d{2}')
