-- Flag state machine per workflow and outcome.
SELECT * FROM (VALUES
  ('stage_to_load', 'success', 'Y', 'M', 'N'), ('stage_to_load', 'no_data', 'Y', 'Y', 'Y'), ('stage_to_load', 'failure', 'N', 'N', 'N'),
  ('load_to_transform', 'success', 'Y', 'Y', 'N'), ('load_to_transform', 'no_data', 'Y', 'Y', 'Y'), ('load_to_transform', 'failure', 'Y', 'N', 'N'),
  ('transform_to_refine', 'success', 'Y', 'Y', 'Y'), ('transform_to_refine', 'failure', 'Y', 'Y', 'N'))
  AS t(workflow, outcome, stage_flag, transformation_flag, refine_flag)
