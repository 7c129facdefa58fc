SELECT month, channel_group, opportunity_id, lead_id, est_monthly_rev AS est_monthly_rev, est_ltv_12m AS est_ltv_12m FROM won_ltv
