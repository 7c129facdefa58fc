SELECT 'dim_channel' AS dim_name, count(*)::BIGINT AS rows, count(DISTINCT channel_key)::BIGINT AS distinct_keys FROM dim_channel
UNION ALL SELECT 'dim_reason', count(*)::BIGINT, count(DISTINCT reason_key)::BIGINT FROM dim_reason
