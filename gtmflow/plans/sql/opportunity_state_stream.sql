, latest AS (
  SELECT * FROM opportunity_updates
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1)
SELECT opportunity_id, stage_name, lost_reason_c, closed_lost_notes_c, business_issue_c, how_did_you_hear_about_us_c, created_date, demo_held, demo_set_date, demo_time, close_date, last_sales_call_date_time, account_id, system_modstamp FROM latest WHERE NOT is_deleted
