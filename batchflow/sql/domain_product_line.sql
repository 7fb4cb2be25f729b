-- Product lines of the window's policies within the lookback.
WITH t AS (SELECT trim(pol_nbr, ' ') AS pol_nbr, trim(prdct_ln_cd, ' ') AS prdct_ln_cd, CASE WHEN regexp_full_match(cov_seq, ' *[+-]?\d+ *') THEN TRY_CAST(trim(cov_seq, ' ') AS INTEGER) END AS cov_seq,
  CASE WHEN regexp_full_match(cov_limit_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(cov_limit_amt, ' ') AS DECIMAL(18,2)) END AS cov_limit_amt, CASE WHEN regexp_full_match(deductible_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(deductible_amt, ' ') AS DECIMAL(18,2)) END AS deductible_amt, CAST(COALESCE(CASE WHEN regexp_full_match(prdct_eff_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(prdct_eff_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(prdct_eff_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(prdct_eff_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(prdct_eff_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(prdct_eff_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(prdct_eff_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(prdct_eff_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(prdct_eff_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(prdct_eff_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(prdct_eff_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(prdct_eff_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(prdct_eff_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(prdct_eff_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS prdct_eff_dt,
  src_batch_id, src_batch_date FROM pol_prdct_ln_stg WHERE src_batch_id BETWEEN 2022010100 AND 2024031023)
SELECT t.pol_nbr, COALESCE(c.code, 'UNK') AS prdct_ln_code, t.cov_seq, t.cov_limit_amt, t.deductible_amt, t.prdct_eff_dt, t.src_batch_id
FROM t LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'prdct_ln' GROUP BY raw_value) c ON t.prdct_ln_cd = c.raw_value
WHERE t.pol_nbr IN (SELECT DISTINCT trim(pol_nbr, ' ') AS pol FROM pol_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023 AND pol_nbr IS NOT NULL)
