-- One row per landed JSON flag; rows without flags keep one null row.
WITH j AS (SELECT evnt_id, ingest_ts, CASE WHEN json_valid(attrs_json) AND json_type(attrs_json) = 'OBJECT' AND json_type(attrs_json, '$.flags') = 'ARRAY'
    THEN CAST(json_extract(attrs_json, '$.flags') AS VARCHAR[]) END AS flags FROM pol_evnt_landing)
SELECT evnt_id, ingest_ts, CAST(i - 1 AS INTEGER) AS pos, flags[i] AS flag FROM j, range(1, len(flags) + 1) r(i) WHERE len(flags) > 0
UNION ALL SELECT evnt_id, ingest_ts, NULL, NULL FROM j WHERE flags IS NULL OR len(flags) = 0
