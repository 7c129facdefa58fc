SELECT 'month_channel' AS level, month, channel_group, opp_created, demos_set, demos_held, closed_won, closed_lost FROM funnel_monthly
UNION ALL
SELECT 'month', month, NULL, sum(opp_created)::BIGINT, sum(demos_set)::BIGINT, sum(demos_held)::BIGINT, sum(closed_won)::BIGINT, sum(closed_lost)::BIGINT
FROM funnel_monthly GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, sum(opp_created)::BIGINT, sum(demos_set)::BIGINT, sum(demos_held)::BIGINT, sum(closed_won)::BIGINT, sum(closed_lost)::BIGINT
FROM funnel_monthly
