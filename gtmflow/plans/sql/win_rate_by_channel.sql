, g AS (
  SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, channel_group,
         count(*) FILTER (WHERE stage_name = 'CLOSED WON')::BIGINT AS won,
         count(*) FILTER (WHERE stage_name LIKE 'CLOSED LOST%')::BIGINT AS lost
  FROM flagged
  WHERE close_date IS NOT NULL AND (stage_name = 'CLOSED WON' OR stage_name LIKE 'CLOSED LOST%')
  GROUP BY 1, 2)
SELECT month, channel_group, won, lost, won::DOUBLE / (won + lost)::DOUBLE AS win_rate FROM g
