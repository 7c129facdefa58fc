-- opportunities := merged_opportunities
latest AS (
  SELECT * FROM opportunity_updates
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1),
merged_opportunities AS (
  SELECT opportunity_id, stage_name, lost_reason_c, closed_lost_notes_c, business_issue_c, how_did_you_hear_about_us_c, created_date, demo_held, demo_set_date, demo_time, close_date, last_sales_call_date_time, account_id FROM latest WHERE NOT is_deleted
  UNION ALL
  SELECT DISTINCT opportunity_id, stage_name, lost_reason_c, closed_lost_notes_c, business_issue_c, how_did_you_hear_about_us_c, created_date, demo_held, demo_set_date, demo_time, close_date, last_sales_call_date_time, account_id FROM opportunities
  WHERE opportunity_id NOT IN (SELECT opportunity_id FROM opportunity_updates)),
-- shared --
, open_rows AS (
  SELECT opportunity_id, created_date::TIMESTAMP AS opened,
         CASE WHEN stage_name = 'CLOSED WON' OR stage_name LIKE 'CLOSED LOST%' THEN greatest(created_date, close_date) + INTERVAL 1 DAY ELSE TIMESTAMP 'infinity' END AS ended
  FROM fact_opportunity
  WHERE created_date IS NOT NULL AND (close_date IS NOT NULL OR NOT coalesce(stage_name = 'CLOSED WON' OR stage_name LIKE 'CLOSED LOST%', false))),
held AS (
  SELECT rep_id, opportunity_id, assigned_at::TIMESTAMP AS since,
         coalesce(lead(assigned_at::TIMESTAMP) OVER (PARTITION BY opportunity_id ORDER BY assigned_at), TIMESTAMP 'infinity') AS until
  FROM (SELECT DISTINCT * FROM opportunity_reps)),
spans AS (
  SELECT rep_id, opportunity_id, greatest(since, opened) AS since, least(until, ended) AS until
  FROM held JOIN open_rows USING (opportunity_id) WHERE rep_id IS NOT NULL AND greatest(since, opened) < least(until, ended)),
months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(since)) FROM spans)::TIMESTAMP,
                                (SELECT date_trunc('month', max(assigned_at)::TIMESTAMP) FROM opportunity_reps)::TIMESTAMP, INTERVAL 1 MONTH)) AS month),
instants AS (
  SELECT rep_id, since AS instant FROM spans
  UNION SELECT rep_id, month FROM spans, months
  UNION SELECT rep_id, month + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND FROM spans, months),
loads AS (
  SELECT i.rep_id, i.instant, count(DISTINCT opportunity_id) AS deals
  FROM instants i JOIN spans s ON s.rep_id = i.rep_id AND s.since <= i.instant AND i.instant < s.until GROUP BY 1, 2)
SELECT rep_id, month::DATE AS month, max(deals) AS peak_open,
       coalesce(max(deals) FILTER (WHERE instant = month + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND), 0) AS open_at_end
FROM loads JOIN months ON date_trunc('month', instant) = month GROUP BY 1, 2
