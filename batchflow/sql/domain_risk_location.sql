-- Risk locations of the window's policies within the lookback.
WITH t AS (SELECT trim(pol_nbr, ' ') AS pol_nbr, CASE WHEN regexp_full_match(loc_seq, ' *[+-]?\d+ *') THEN TRY_CAST(trim(loc_seq, ' ') AS INTEGER) END AS loc_seq, trim(addr_line1, ' ') AS addr_line1,
  trim(addr_line2, ' ') AS addr_line2, trim(city_nm, ' ') AS city_nm, trim(state_cd, ' ') AS state_cd, trim(postal_cd, ' ') AS postal_cd,
  trim(country_cd, ' ') AS country_cd, CASE WHEN regexp_full_match(latitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *') THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *') THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS longitude, src_batch_id, src_batch_date FROM pol_risk_geo_loc_stg WHERE src_batch_id BETWEEN 2022010100 AND 2024031023)
SELECT pol_nbr, loc_seq, addr_line1, addr_line2, city_nm, state_cd, postal_cd, country_cd, latitude, longitude, src_batch_id
FROM t WHERE t.pol_nbr IN (SELECT DISTINCT trim(pol_nbr, ' ') AS pol FROM pol_stg WHERE src_batch_id BETWEEN 2024030400 AND 2024031023 AND pol_nbr IS NOT NULL)
