-- Loaded events, premium and policies per batch month and line of business.
WITH p AS (SELECT trim(pol_nbr, ' ') AS pol_nbr, CASE WHEN regexp_full_match(pol_ver, ' *[+-]?\d+ *') THEN TRY_CAST(trim(pol_ver, ' ') AS INTEGER) END AS pol_ver, trim(lob_cd, ' ') AS lob_cd,
  trim(pol_status_cd, ' ') AS pol_status_cd, CAST(COALESCE(CASE WHEN regexp_full_match(pol_eff_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(pol_eff_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(pol_eff_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(pol_eff_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_eff_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(pol_eff_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(pol_eff_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS pol_eff_dt, CAST(COALESCE(CASE WHEN regexp_full_match(pol_exp_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(pol_exp_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(pol_exp_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(pol_exp_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pol_exp_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(pol_exp_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(pol_exp_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS pol_exp_dt,
  trim(insured_nm, ' ') AS insured_nm, CASE WHEN regexp_full_match(annual_prem, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(annual_prem, ' ') AS DECIMAL(18,2)) END AS annual_prem, trim(cust_acct_nbr, ' ') AS cust_acct_nbr,
  trim(state_cd, ' ') AS state_cd, agency_cd, src_batch_id, src_batch_date FROM pol_stg),
m AS (SELECT pol_nbr, lob_cd FROM (SELECT *, row_number() OVER (PARTITION BY pol_nbr ORDER BY src_batch_id DESC, pol_ver DESC NULLS LAST,
  lob_cd DESC NULLS LAST, pol_status_cd DESC NULLS LAST, pol_eff_dt DESC NULLS LAST, pol_exp_dt DESC NULLS LAST, insured_nm DESC NULLS LAST,
  annual_prem DESC NULLS LAST, cust_acct_nbr DESC NULLS LAST, state_cd DESC NULLS LAST, agency_cd DESC NULLS LAST, src_batch_date DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM p)) WHERE rn = 1),
ml AS (SELECT m.pol_nbr, COALESCE(c.code, 'UNK') AS lob_code FROM m LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'lob' GROUP BY raw_value) c ON m.lob_cd = c.raw_value)
SELECT CAST(l.src_batch_id // 10000 AS INTEGER) AS batch_month, COALESCE(ml.lob_code, 'UNK') AS lob_code, count(*) AS events,
  CAST(COALESCE(sum(l.prem_amt), 0) AS DECIMAL(38,2)) AS premium, count(DISTINCT l.pol_nbr) AS policies
FROM pol_evnt_load l LEFT JOIN ml ON l.pol_nbr = ml.pol_nbr
GROUP BY 1, 2
