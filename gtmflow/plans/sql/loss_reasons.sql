, lost AS (
  SELECT loss_reason_group, count(*) AS c FROM fact_opportunity
  WHERE stage_name LIKE 'CLOSED LOST%' AND close_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  GROUP BY 1)
SELECT r.reason_group, l.loss_reason_group, (count(*) * max(l.c))::BIGINT AS closed_lost
FROM lost l LEFT JOIN dim_reason r ON l.loss_reason_group = r.reason_group
GROUP BY r.reason_group, l.loss_reason_group
ORDER BY closed_lost DESC
