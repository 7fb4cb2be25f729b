-- Events that staging and the load layer don't have alike, by the newest row of each side.
WITH d AS (SELECT e.evnt_id, e.pol_nbr, COALESCE(c.code, 'UNK') AS evnt_type_cd, e.evnt_dt, e.trans_eff_ts, e.prem_amt, e.pty_id,
  e.agent_cd, e.evnt_desc, e.src_batch_id
FROM (SELECT trim(evnt_id, ' ') AS evnt_id, trim(pol_nbr, ' ') AS pol_nbr, trim(evnt_type_cd, ' ') AS evnt_type_cd,
  CAST(COALESCE(CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(evnt_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(evnt_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(evnt_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS evnt_dt,
  timezone('UTC', COALESCE(CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}/\d{2}/\d{2}') THEN try_strptime(trans_eff_ts, '%Y/%m/%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4}') THEN try_strptime(trans_eff_ts, '%m-%d-%Y') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d %H:%M:%S.%g') END)) AS trans_eff_ts,
  CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END AS prem_amt, pty_id, trim(agent_cd, ' ') AS agent_cd, trim(evnt_desc, ' ') AS evnt_desc,
  trim(src_sys_cd, ' ') AS src_sys_cd, src_batch_id, src_batch_date FROM pol_evnt_stg ) e LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'evnt_type' GROUP BY raw_value) c ON e.evnt_type_cd = c.raw_value
WHERE e.evnt_id IS NOT NULL AND e.pol_nbr IS NOT NULL),
s AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY evnt_id ORDER BY src_batch_id DESC, pol_nbr DESC NULLS LAST, evnt_type_cd DESC NULLS LAST, evnt_dt DESC NULLS LAST, trans_eff_ts DESC NULLS LAST, prem_amt DESC NULLS LAST, pty_id DESC NULLS LAST, agent_cd DESC NULLS LAST, evnt_desc DESC NULLS LAST) = 1),
l AS (SELECT * FROM pol_evnt_load WHERE evnt_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY evnt_id ORDER BY src_batch_id DESC, load_ts DESC NULLS LAST, pol_nbr DESC NULLS LAST, evnt_type_cd DESC NULLS LAST, evnt_dt DESC NULLS LAST, trans_eff_ts DESC NULLS LAST, prem_amt DESC NULLS LAST, pty_id DESC NULLS LAST, agent_cd DESC NULLS LAST, evnt_desc DESC NULLS LAST) = 1),
x AS (SELECT COALESCE(s.evnt_id, l.evnt_id) AS evnt_id,
  CASE WHEN l.evnt_id IS NULL THEN 'missing_in_load' WHEN s.evnt_id IS NULL THEN 'missing_in_stage' ELSE 'changed' END AS kind,
  concat_ws(',', CASE WHEN s.pol_nbr IS DISTINCT FROM l.pol_nbr THEN 'pol_nbr' END,
    CASE WHEN s.evnt_type_cd IS DISTINCT FROM l.evnt_type_cd THEN 'evnt_type_cd' END,
    CASE WHEN s.evnt_dt IS DISTINCT FROM l.evnt_dt THEN 'evnt_dt' END,
    CASE WHEN s.trans_eff_ts IS DISTINCT FROM l.trans_eff_ts THEN 'trans_eff_ts' END,
    CASE WHEN s.prem_amt IS DISTINCT FROM l.prem_amt THEN 'prem_amt' END,
    CASE WHEN s.pty_id IS DISTINCT FROM l.pty_id THEN 'pty_id' END,
    CASE WHEN s.agent_cd IS DISTINCT FROM l.agent_cd THEN 'agent_cd' END,
    CASE WHEN s.evnt_desc IS DISTINCT FROM l.evnt_desc THEN 'evnt_desc' END) AS changed_columns,
  s.src_batch_id AS stage_batch_id, l.src_batch_id AS load_batch_id FROM s FULL JOIN l ON s.evnt_id = l.evnt_id)
SELECT evnt_id, kind, CASE WHEN kind = 'changed' THEN changed_columns END AS changed_columns, stage_batch_id, load_batch_id
FROM x WHERE kind <> 'changed' OR changed_columns <> ''
