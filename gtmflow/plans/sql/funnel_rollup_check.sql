, d AS (
  SELECT CAST(date_trunc('month', dt) AS DATE) AS month, channel_group,
    sum(opp_created)::BIGINT AS opp_created, sum(demos_set)::BIGINT AS demos_set, sum(demos_held)::BIGINT AS demos_held,
    sum(closed_won)::BIGINT AS closed_won, sum(closed_lost)::BIGINT AS closed_lost
  FROM funnel_daily GROUP BY 1, 2),
j AS (
  SELECT coalesce(d.month, m.month) AS month, coalesce(d.channel_group, m.channel_group) AS channel_group,
    [coalesce(d.opp_created, 0), coalesce(d.demos_set, 0), coalesce(d.demos_held, 0), coalesce(d.closed_won, 0), coalesce(d.closed_lost, 0)] AS dv,
    [coalesce(m.opp_created, 0), coalesce(m.demos_set, 0), coalesce(m.demos_held, 0), coalesce(m.closed_won, 0), coalesce(m.closed_lost, 0)] AS mv
  FROM d FULL OUTER JOIN funnel_monthly m ON d.month IS NOT DISTINCT FROM m.month AND d.channel_group IS NOT DISTINCT FROM m.channel_group),
u AS (
  SELECT month, channel_group, unnest(['opp_created', 'demos_set', 'demos_held', 'closed_won', 'closed_lost']) AS measure,
         unnest(dv) AS daily_sum, unnest(mv) AS monthly_value FROM j)
SELECT month, channel_group, measure, daily_sum::BIGINT AS daily_sum, monthly_value::BIGINT AS monthly_value FROM u WHERE daily_sum <> monthly_value
