SELECT opportunity_id, stage_name, opp_start_date, close_date,
       demo_set_flag::INTEGER AS demo_set_flag, demo_held_flag::INTEGER AS demo_held_flag,
       closed_won_flag::INTEGER AS closed_won_flag, closed_lost_flag::INTEGER AS closed_lost_flag
FROM flagged
