-- City code table by code-point rank.
SELECT 'city' AS code_set, v AS raw_value, lpad(CAST(row_number() OVER (ORDER BY encode(v)) AS VARCHAR), 4, '0') AS code
FROM (SELECT DISTINCT trim(city_nm, ' ') AS v FROM pol_risk_geo_loc_stg WHERE trim(city_nm, ' ') IS NOT NULL AND trim(city_nm, ' ') <> '')
