-- Rows, distinct rows and surplus exact copies per staging day.
SELECT src_batch_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n - 1) AS surplus_copies
FROM (SELECT src_batch_date, count(*) AS n FROM pol_evnt_stg
  GROUP BY evnt_id, pol_nbr, evnt_type_cd, evnt_dt, trans_eff_ts, prem_amt, pty_id, agent_cd, evnt_desc, src_sys_cd,
    src_batch_id, src_batch_date)
GROUP BY src_batch_date
