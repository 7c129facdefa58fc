SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, channel_group, count(*)::BIGINT AS wins,
       avg(date_diff('day', created_date, close_date)) AS avg_days, max(date_diff('day', created_date, close_date))::INTEGER AS max_days
FROM flagged WHERE stage_name = 'CLOSED WON' AND created_date IS NOT NULL AND close_date IS NOT NULL GROUP BY 1, 2
