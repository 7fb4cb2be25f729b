-- Party roles of the window with role codes and policy presence.
WITH t AS (SELECT pty_id, trim(pol_nbr, ' ') AS pol_nbr, trim(role_cd, ' ') AS role_cd, trim(pty_nm, ' ') AS pty_nm,
  CAST(COALESCE(CASE WHEN regexp_full_match(birth_dt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(birth_dt, '%d-%m-%Y %H:%M:%S') END, CASE WHEN regexp_full_match(birth_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(birth_dt, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(birth_dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(birth_dt, '%Y-%m-%d') END, CASE WHEN regexp_full_match(birth_dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(birth_dt, '%Y/%m/%d') END, CASE WHEN regexp_full_match(birth_dt, '\d{2}-\d{2}-\d{4}') THEN try_strptime(birth_dt, '%m-%d-%Y') END, CASE WHEN regexp_full_match(birth_dt, '\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(birth_dt, '%Y.%m.%d %H:%M:%S') END, CASE WHEN regexp_full_match(birth_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(birth_dt, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS birth_dt, trim(email_addr, ' ') AS email_addr, src_batch_id, src_batch_date FROM pty_role_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023),
k AS (SELECT DISTINCT trim(pol_nbr, ' ') AS pol FROM pol_stg WHERE src_batch_id BETWEEN 2022010100 AND 2024031023 AND pol_nbr IS NOT NULL)
SELECT t.pty_id, t.pol_nbr, COALESCE(c.code, 'UNK') AS role_code, t.pty_nm, t.birth_dt, t.email_addr,
  t.pol_nbr IN (SELECT pol FROM k) AND t.pol_nbr IS NOT NULL AS policy_known, t.src_batch_id
FROM t LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'role' GROUP BY raw_value) c ON t.role_cd = c.raw_value
