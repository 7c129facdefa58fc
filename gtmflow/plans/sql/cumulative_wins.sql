, m AS (
  SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, channel_group, count(*)::BIGINT AS wins
  FROM flagged WHERE stage_name = 'CLOSED WON' AND close_date IS NOT NULL GROUP BY 1, 2)
SELECT month, channel_group, wins,
       (sum(wins) OVER (PARTITION BY channel_group ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS wins_to_date
FROM m
