SELECT * FROM (
  SELECT 'day' AS grain, dt AS period_start, channel_group, demos_set, demos_held FROM funnel_daily
  UNION ALL SELECT 'month', month, channel_group, demos_set, demos_held FROM funnel_monthly
  UNION ALL SELECT 'window', DATE '2024-01-01', NULL, demos_set, demos_held FROM funnel_period) x
WHERE demos_held > demos_set
