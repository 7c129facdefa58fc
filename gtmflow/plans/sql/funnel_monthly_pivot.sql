, p AS (
  SELECT month,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'PAID_SOCIAL'), 0)::BIGINT AS paid_social,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'OUTBOUND'), 0)::BIGINT AS outbound,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'MEDIA'), 0)::BIGINT AS media,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'VIDEO'), 0)::BIGINT AS video,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'SEARCH'), 0)::BIGINT AS search,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'REFERRAL'), 0)::BIGINT AS referral,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'WOM'), 0)::BIGINT AS wom,
    coalesce(sum(opp_created) FILTER (WHERE channel_group = 'OTHER'), 0)::BIGINT AS other,
    coalesce(sum(opp_created) FILTER (WHERE channel_group IS NULL), 0)::BIGINT AS no_channel
  FROM funnel_monthly GROUP BY month)
SELECT *, (paid_social + outbound + media + video + search + referral + wom + other + no_channel)::BIGINT AS total FROM p
