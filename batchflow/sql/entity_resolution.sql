-- Distinct (role, entity) of source pas1 over the event, policy, party, coverage and unknown domains.
SELECT DISTINCT role, entity_name FROM (
  SELECT 'driving' AS role, unnest(driving_entity_list) AS entity_name FROM source_target_config
  WHERE source_name = 'pas1' AND domain IN ('event', 'policy', 'party', 'coverage', 'unknown')
  UNION ALL
  SELECT 'source' AS role, unnest(source_entity_list) AS entity_name FROM source_target_config
  WHERE source_name = 'pas1' AND domain IN ('event', 'policy', 'party', 'coverage', 'unknown')
) WHERE entity_name IS NOT NULL
