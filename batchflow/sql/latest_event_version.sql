-- Newest staged version of each event id.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY evnt_id ORDER BY src_batch_id DESC, pol_nbr DESC NULLS LAST, evnt_type_cd DESC NULLS LAST,
  evnt_dt DESC NULLS LAST, trans_eff_ts DESC NULLS LAST, prem_amt DESC NULLS LAST, pty_id DESC NULLS LAST, agent_cd DESC NULLS LAST,
  evnt_desc DESC NULLS LAST, src_sys_cd DESC NULLS LAST, src_batch_date DESC NULLS LAST) AS rn
FROM (SELECT DISTINCT * FROM pol_evnt_stg WHERE evnt_id IS NOT NULL)) WHERE rn = 1
