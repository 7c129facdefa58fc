, upto AS (
  SELECT * FROM opportunity_updates WHERE system_modstamp <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1)
SELECT opportunity_id, upper(trim(stage_name, ' ')) AS stage, system_modstamp FROM upto WHERE NOT is_deleted
