-- Late and future-dated staged events per staging day.
WITH t AS (SELECT src_batch_date, CAST(COALESCE(CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(evnt_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(evnt_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(evnt_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS d FROM pol_evnt_stg)
SELECT src_batch_date, count(*) AS staged_rows, count(d) AS dated_rows, count(*) FILTER (WHERE src_batch_date - d > 30) AS late_rows,
  count(*) FILTER (WHERE d > src_batch_date) AS future_rows, CAST(max(src_batch_date - d) AS INTEGER) AS max_lag_days
FROM t GROUP BY src_batch_date
