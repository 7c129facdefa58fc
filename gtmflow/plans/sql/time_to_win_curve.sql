, deals AS (
  SELECT d.channel_group, f.created_date, f.stage_name = 'CLOSED WON' AS is_won, f.stage_name LIKE 'CLOSED LOST%' AS is_lost, greatest(f.created_date, f.close_date) AS ended, f.close_date
  FROM fact_opportunity f LEFT JOIN dim_channel d ON f.source_channel = d.channel_key
  WHERE f.created_date <= DATE '2025-06-30'),
ages AS (
  SELECT channel_group, coalesce(is_won, false) AND ended <= DATE '2025-06-30' AS won, coalesce(is_lost, false) AND ended <= DATE '2025-06-30' AS lost,
         CASE WHEN (coalesce(is_won, false) OR coalesce(is_lost, false)) AND ended <= DATE '2025-06-30' THEN ended ELSE DATE '2025-06-30' END - created_date AS days
  FROM deals WHERE close_date IS NOT NULL OR NOT (coalesce(is_won, false) OR coalesce(is_lost, false))),
ends AS (
  SELECT a.channel_group, a.days, a.won, a.lost,
         (SELECT count(*) FROM ages b WHERE b.channel_group IS NOT DISTINCT FROM a.channel_group AND b.days >= a.days) AS at_risk
  FROM (SELECT channel_group, days, count(*) FILTER (won) AS won, count(*) FILTER (lost) AS lost FROM ages GROUP BY 1, 2) a WHERE won + lost > 0),
shares AS (
  SELECT a.*, (SELECT product(1 - (b.won + b.lost) / b.at_risk) FROM ends b WHERE b.channel_group IS NOT DISTINCT FROM a.channel_group AND b.days <= a.days) AS still_open,
         coalesce((SELECT product(1 - (b.won + b.lost) / b.at_risk) FROM ends b WHERE b.channel_group IS NOT DISTINCT FROM a.channel_group AND b.days < a.days), 1) AS open_before
  FROM ends a)
SELECT channel_group, days::INTEGER AS days, at_risk, won, lost, still_open,
       sum(open_before * won / at_risk) OVER (PARTITION BY channel_group ORDER BY days) AS won_share
FROM shares
