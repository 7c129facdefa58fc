SELECT f.leads, f.opps, f.demos_set, f.demos_held, f.closed_won, f.closed_lost,
       f.win_rate_from_demo AS win_rate_from_demo, c.total_spend, c.wins AS cac_wins, c.naive_cac AS naive_cac
FROM funnel_period f, spend_cac c
