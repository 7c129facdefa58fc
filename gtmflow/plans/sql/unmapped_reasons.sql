SELECT d.reason_key, count(*) FILTER (WHERE o.stage_name LIKE 'CLOSED LOST%')::BIGINT AS losses, count(*)::BIGINT AS rows
FROM dim_reason d JOIN stg2_opportunities o ON o.lost_reason = d.reason_key
WHERE d.reason_group = 'OTHER' GROUP BY 1
