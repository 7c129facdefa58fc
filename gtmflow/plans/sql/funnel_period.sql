SELECT leads, opps, demos_set, demos_held, closed_won, closed_lost, win_rate_from_demo AS win_rate_from_demo FROM funnel_period
