-- Staged raw codes without a code-table entry.
WITH v AS (
  SELECT 'evnt_type' AS code_set, trim(evnt_type_cd, ' ') AS raw_value FROM pol_evnt_stg
  UNION ALL SELECT 'lob', trim(lob_cd, ' ') FROM pol_stg
  UNION ALL SELECT 'pol_status', trim(pol_status_cd, ' ') FROM pol_stg
  UNION ALL SELECT 'role', trim(role_cd, ' ') FROM pty_role_stg
  UNION ALL SELECT 'prdct_ln', trim(prdct_ln_cd, ' ') FROM pol_prdct_ln_stg)
SELECT code_set, raw_value, count(*) AS rows FROM v WHERE raw_value IS NOT NULL AND raw_value <> ''
  AND (code_set, raw_value) NOT IN (SELECT (code_set, raw_value) FROM code_values)
GROUP BY code_set, raw_value
