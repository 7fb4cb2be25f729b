-- Staged events with more than one version, first and last by (batch, amount, type), nulls lowest.
WITH t AS (SELECT DISTINCT trim(evnt_id, ' ') AS evnt_id, src_batch_id, CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END AS prem_amt, trim(evnt_type_cd, ' ') AS evnt_type_cd
  FROM pol_evnt_stg WHERE trim(evnt_id, ' ') IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY evnt_id) AS versions,
  row_number() OVER (PARTITION BY evnt_id ORDER BY src_batch_id, prem_amt NULLS FIRST, evnt_type_cd NULLS FIRST) AS up,
  row_number() OVER (PARTITION BY evnt_id ORDER BY src_batch_id DESC, prem_amt DESC NULLS LAST, evnt_type_cd DESC NULLS LAST) AS down FROM t),
f AS (SELECT * FROM r WHERE up = 1), l AS (SELECT * FROM r WHERE down = 1)
SELECT f.evnt_id, f.versions, f.src_batch_id AS first_batch_id, l.src_batch_id AS last_batch_id, f.prem_amt AS first_prem_amt,
  l.prem_amt AS last_prem_amt, CAST(l.prem_amt - f.prem_amt AS DECIMAL(19,2)) AS prem_change, f.evnt_type_cd IS DISTINCT FROM l.evnt_type_cd AS type_changed
FROM f JOIN l ON f.evnt_id = l.evnt_id WHERE f.versions > 1
