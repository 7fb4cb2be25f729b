-- Each window event with the policy version in force at its batch.
WITH e AS (SELECT trim(evnt_id, ' ') AS evnt_id, trim(pol_nbr, ' ') AS pol_nbr, trim(evnt_type_cd, ' ') AS evnt_type_cd,
  CAST(COALESCE(CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(evnt_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(evnt_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(evnt_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(evnt_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(evnt_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(evnt_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(evnt_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS evnt_dt,
  timezone('UTC', COALESCE(CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}/\d{2}/\d{2}') THEN try_strptime(trans_eff_ts, '%Y/%m/%d') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{2}-\d{2}-\d{4}') THEN try_strptime(trans_eff_ts, '%m-%d-%Y') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trans_eff_ts, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(trans_eff_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trans_eff_ts, '%Y-%m-%d %H:%M:%S.%g') END)) AS trans_eff_ts,
  CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END AS prem_amt, pty_id, trim(agent_cd, ' ') AS agent_cd, trim(evnt_desc, ' ') AS evnt_desc,
  trim(src_sys_cd, ' ') AS src_sys_cd, src_batch_id, src_batch_date FROM pol_evnt_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023),
ev AS (SELECT evnt_id, src_batch_id, pol_nbr FROM e WHERE evnt_id IS NOT NULL AND pol_nbr IS NOT NULL),
p AS (SELECT DISTINCT * FROM (SELECT trim(pol_nbr, ' ') AS pol_nbr, CASE WHEN regexp_full_match(pol_ver, ' *[+-]?\d+ *') THEN TRY_CAST(trim(pol_ver, ' ') AS INTEGER) END AS pol_ver, trim(lob_cd, ' ') AS lob_cd,
  trim(pol_status_cd, ' ') AS pol_status_cd, CAST(COALESCE(CASE WHEN regexp_full_match(pol_eff_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(pol_eff_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(pol_eff_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(pol_eff_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(pol_eff_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS pol_eff_dt, CAST(COALESCE(CASE WHEN regexp_full_match(pol_exp_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(pol_exp_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(pol_exp_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(pol_exp_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(pol_exp_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS pol_exp_dt,
  trim(insured_nm, ' ') AS insured_nm, CASE WHEN regexp_full_match(annual_prem, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(annual_prem, ' ') AS DECIMAL(18,2)) END AS annual_prem, trim(cust_acct_nbr, ' ') AS cust_acct_nbr,
  trim(state_cd, ' ') AS state_cd, agency_cd, src_batch_id, src_batch_date FROM pol_stg WHERE src_batch_id BETWEEN 2022010100 AND 2024031023)),
pc AS (SELECT p.pol_nbr, p.pol_ver, p.src_batch_id, COALESCE(l.code, 'UNK') AS lob_code, COALESCE(s.code, 'UNK') AS pol_status_code
  FROM p LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'lob' GROUP BY raw_value) l ON p.lob_cd = l.raw_value LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'pol_status' GROUP BY raw_value) s ON p.pol_status_cd = s.raw_value),
best AS (SELECT d.pol_nbr, d.src_batch_id, max((pc.src_batch_id, pc.pol_ver, pc.lob_code, pc.pol_status_code)) AS v
  FROM (SELECT DISTINCT pol_nbr, src_batch_id FROM ev) d JOIN pc ON pc.pol_nbr = d.pol_nbr AND pc.src_batch_id <= d.src_batch_id
  GROUP BY d.pol_nbr, d.src_batch_id)
SELECT ev.evnt_id, ev.src_batch_id, ev.pol_nbr, best.v[2] AS pol_ver, best.v[3] AS lob_code, best.v[4] AS pol_status_code
FROM ev LEFT JOIN best ON ev.pol_nbr = best.pol_nbr AND ev.src_batch_id = best.src_batch_id
