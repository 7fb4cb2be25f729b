-- Latest arrival per landed event id with its copy count.
SELECT evnt_id, ingest_ts, src_file, prem_amt, evnt_type_cd, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY evnt_id ORDER BY ingest_ts DESC, src_file DESC NULLS LAST, prem_amt DESC NULLS LAST, evnt_type_cd DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY evnt_id) AS copies
  FROM pol_evnt_landing WHERE evnt_id IS NOT NULL) WHERE rn = 1
