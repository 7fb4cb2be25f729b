-- Policy load rows of the window.
WITH p AS (SELECT trim(pol_nbr, ' ') AS pol_nbr, CASE WHEN regexp_full_match(pol_ver, ' *[+-]?\d+ *') THEN TRY_CAST(trim(pol_ver, ' ') AS INTEGER) END AS pol_ver, trim(lob_cd, ' ') AS lob_cd,
  trim(pol_status_cd, ' ') AS pol_status_cd, CAST(COALESCE(CASE WHEN regexp_full_match(pol_eff_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(pol_eff_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(pol_eff_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(pol_eff_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(pol_eff_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS pol_eff_dt, CAST(COALESCE(CASE WHEN regexp_full_match(pol_exp_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(pol_exp_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(pol_exp_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(pol_exp_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(pol_exp_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS pol_exp_dt,
  trim(insured_nm, ' ') AS insured_nm, CASE WHEN regexp_full_match(annual_prem, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(annual_prem, ' ') AS DECIMAL(18,2)) END AS annual_prem, trim(cust_acct_nbr, ' ') AS cust_acct_nbr,
  trim(state_cd, ' ') AS state_cd, agency_cd, src_batch_id, src_batch_date FROM pol_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023)
SELECT p.pol_nbr, p.pol_ver, COALESCE(l.code, 'UNK') AS lob_code, COALESCE(s.code, 'UNK') AS pol_status_code, p.pol_eff_dt, p.pol_exp_dt,
  p.insured_nm, p.annual_prem, p.cust_acct_nbr, p.state_cd, p.src_batch_id
FROM p LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'lob' GROUP BY raw_value) l ON p.lob_cd = l.raw_value LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'pol_status' GROUP BY raw_value) s ON p.pol_status_cd = s.raw_value
