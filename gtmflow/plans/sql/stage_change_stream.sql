, versions AS (
  SELECT DISTINCT opportunity_id, system_modstamp, upper(trim(stage_name, ' ')) AS stage FROM opportunity_updates),
ordered AS (
  SELECT *, lag(stage) OVER w AS prev_stage, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY opportunity_id ORDER BY system_modstamp)),
changes AS (
  SELECT opportunity_id, system_modstamp, CASE WHEN n > 1 THEN prev_stage END AS from_stage, stage AS to_stage
  FROM ordered WHERE n = 1 OR prev_stage IS DISTINCT FROM stage)
SELECT * FROM changes
