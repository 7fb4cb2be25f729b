-- Rejected window rows with their reasons.
WITH t AS (SELECT *, prem_amt AS raw_amt, CASE WHEN regexp_full_match(prem_amt, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST(trim(prem_amt, ' ') AS DECIMAL(18,2)) END AS amt, trim(evnt_id, ' ') AS eid, trim(pol_nbr, ' ') AS pnb,
    trim(evnt_type_cd, ' ') AS etc FROM pol_evnt_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023),
k AS (SELECT DISTINCT trim(pol_nbr, ' ') AS pol FROM pol_stg WHERE src_batch_id BETWEEN 2022010100 AND 2024031023 AND pol_nbr IS NOT NULL),
c AS (SELECT DISTINCT raw_value FROM code_values WHERE code_set = 'evnt_type'),
n AS (SELECT eid, count(*) AS cnt FROM t WHERE eid IS NOT NULL GROUP BY eid),
f AS (SELECT t.eid AS evnt_id, t.pnb AS pol_nbr, t.src_batch_id,
  t.eid IS NULL AS r1, COALESCE(n.cnt > 1, false) AS r2, t.pnb IS NULL AS r3,
  t.pnb IS NOT NULL AND t.pnb NOT IN (SELECT pol FROM k) AS r4,
  t.raw_amt IS NOT NULL AND t.amt IS NULL AS r5,
  t.etc IS NULL OR t.etc NOT IN (SELECT raw_value FROM c) AS r6
  FROM t LEFT JOIN n ON t.eid = n.eid)
SELECT evnt_id, pol_nbr, src_batch_id, concat_ws(',',
  CASE WHEN r1 THEN 'not_null_evnt_id' END, CASE WHEN r2 THEN 'unique_evnt_id' END, CASE WHEN r3 THEN 'not_null_pol_nbr' END,
  CASE WHEN r4 THEN 'known_policy' END, CASE WHEN r5 THEN 'amount_cast' END, CASE WHEN r6 THEN 'known_event_type' END) AS reasons
FROM f WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6
