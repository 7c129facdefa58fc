SELECT * FROM funnel_monthly WHERE demos_held > demos_set
