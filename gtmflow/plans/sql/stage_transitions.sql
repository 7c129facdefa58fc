, versions AS (
  SELECT DISTINCT opportunity_id, system_modstamp, upper(trim(stage_name, ' ')) AS stage FROM opportunity_updates),
ordered AS (
  SELECT *, lag(stage) OVER w AS prev_stage, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY opportunity_id ORDER BY system_modstamp)),
starts AS (
  SELECT opportunity_id, system_modstamp, stage FROM ordered WHERE n = 1 OR prev_stage IS DISTINCT FROM stage),
segs AS (
  SELECT opportunity_id, stage, system_modstamp AS entered_at,
         lead(system_modstamp) OVER w AS left_at, lead(stage) OVER w AS next_stage, lead(opportunity_id) OVER w AS next_id
  FROM starts WINDOW w AS (PARTITION BY opportunity_id ORDER BY system_modstamp))
SELECT stage AS from_stage, next_stage AS to_stage, count(*)::BIGINT AS transitions, count(DISTINCT opportunity_id)::BIGINT AS records,
       avg((epoch_us(left_at) - epoch_us(entered_at)) / 3600000000.0) AS avg_hours
FROM segs WHERE next_id IS NOT NULL GROUP BY 1, 2
