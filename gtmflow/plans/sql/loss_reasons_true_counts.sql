, lost AS (
  SELECT loss_reason_group, count(*)::BIGINT AS closed_lost FROM fact_opportunity
  WHERE stage_name LIKE 'CLOSED LOST%' AND close_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  GROUP BY 1)
SELECT g.reason_group, l.loss_reason_group, l.closed_lost
FROM lost l LEFT JOIN (SELECT DISTINCT reason_group FROM dim_reason) g ON l.loss_reason_group = g.reason_group
