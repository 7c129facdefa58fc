SELECT * FROM funnel_monthly ORDER BY month NULLS LAST, channel_group NULLS LAST
