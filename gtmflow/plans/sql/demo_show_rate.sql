SELECT month, channel_group, demos_set, demos_held,
       CASE WHEN demos_set = 0 THEN NULL ELSE demos_held::DOUBLE / demos_set::DOUBLE END AS show_rate
FROM funnel_monthly
