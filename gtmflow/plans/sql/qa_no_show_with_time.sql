SELECT count(*) FILTER (WHERE demo_held_ts IS NOT NULL AND contains(lost_reason, 'NO DEMO HELD'))::BIGINT AS rows_time_but_no_demo FROM stg2_opportunities
