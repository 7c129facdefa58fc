, first_lead AS (
  SELECT converted_opportunity_id AS opportunity_id, min(form_submission_date) AS first_date
  FROM fact_lead WHERE converted_opportunity_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', f.close_date) AS DATE) AS month, f.channel_group, count(*)::BIGINT AS wins,
       count(l.first_date)::BIGINT AS wins_with_lead,
       avg(date_diff('day', l.first_date, f.close_date)) AS avg_lead_to_close_days
FROM flagged f LEFT JOIN first_lead l ON l.opportunity_id = f.opportunity_id
WHERE f.stage_name = 'CLOSED WON' AND f.close_date IS NOT NULL
GROUP BY 1, 2
