, versions AS (
  SELECT DISTINCT opportunity_id, system_modstamp, upper(trim(stage_name, ' ')) AS stage FROM opportunity_updates),
ordered AS (
  SELECT *, lag(stage) OVER w AS prev_stage, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY opportunity_id ORDER BY system_modstamp)),
entries AS (
  SELECT opportunity_id, system_modstamp AS entered_at, stage,
         row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp) - 1 AS stages_before
  FROM ordered WHERE n = 1 OR prev_stage IS DISTINCT FROM stage),
open_entries AS (SELECT * FROM entries WHERE stage IS NULL OR NOT starts_with(stage, 'CLOSED')),
touched AS (
  SELECT opportunity_id, entered_at, count(*) AS touches, max(touched_at) AS last_touch_at
  FROM open_entries
  JOIN (SELECT DISTINCT lead_id, converted_opportunity_id AS opportunity_id FROM fact_lead) USING (opportunity_id)
  JOIN (SELECT DISTINCT lead_id, touched_at FROM lead_touches) USING (lead_id)
  WHERE touched_at <= entered_at GROUP BY ALL),
held AS (
  SELECT opportunity_id, entered_at, rep_id
  FROM open_entries JOIN (SELECT DISTINCT * FROM opportunity_reps) USING (opportunity_id)
  WHERE assigned_at <= entered_at
  QUALIFY row_number() OVER (PARTITION BY opportunity_id, entered_at ORDER BY assigned_at DESC) = 1),
won_soon AS (
  SELECT DISTINCT o.opportunity_id, o.entered_at FROM open_entries o JOIN entries w USING (opportunity_id)
  WHERE w.stage = 'CLOSED WON' AND epoch_us(w.entered_at) - epoch_us(o.entered_at) BETWEEN 1 AND 90 * 86400000000)
SELECT o.opportunity_id, o.entered_at, o.stage, o.stages_before, h.rep_id, coalesce(t.touches, 0) AS touches, t.last_touch_at,
       CASE WHEN w.opportunity_id IS NOT NULL THEN true
            WHEN epoch_us(o.entered_at) + 90 * 86400000000 <= (SELECT epoch_us(max(system_modstamp)) FROM opportunity_updates) THEN false
       END AS won_within_90d
FROM open_entries o
LEFT JOIN touched t USING (opportunity_id, entered_at)
LEFT JOIN held h USING (opportunity_id, entered_at)
LEFT JOIN won_soon w USING (opportunity_id, entered_at)
