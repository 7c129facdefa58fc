SELECT d.channel_key, count(*)::BIGINT AS opportunities, count(*) FILTER (WHERE f.stage_name = 'CLOSED WON')::BIGINT AS wins
FROM dim_channel d JOIN fact_opportunity f ON f.source_channel = d.channel_key
WHERE d.channel_group = 'OTHER' GROUP BY 1
