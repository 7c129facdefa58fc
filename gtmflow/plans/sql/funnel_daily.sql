SELECT * FROM funnel_daily ORDER BY dt NULLS LAST, channel_group NULLS LAST
