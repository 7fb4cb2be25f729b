-- Standard event type code per staged event.
SELECT e.evnt_id, e.src_batch_id, trim(e.evnt_type_cd, ' ') AS evnt_type_cd, COALESCE(c.code, 'UNK') AS evnt_type_code
FROM pol_evnt_stg e LEFT JOIN (SELECT raw_value, any_value(code) AS code FROM code_values WHERE code_set = 'evnt_type' GROUP BY raw_value) c ON trim(e.evnt_type_cd, ' ') = c.raw_value
