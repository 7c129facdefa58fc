, s AS (
  SELECT source_channel, any_value(channel_group) AS channel_group, count(*)::BIGINT AS wins
  FROM flagged WHERE stage_name = 'CLOSED WON' AND source_channel IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY wins DESC, source_channel ASC))::INTEGER AS rank, source_channel, channel_group, wins
FROM s ORDER BY wins DESC, source_channel ASC LIMIT 10
