, months AS (SELECT DISTINCT month_date AS month FROM fact_gtm_spend WHERE month_date IS NOT NULL),
s AS (
  SELECT m.month, sum(f.total_spend)::DECIMAL(24,2) AS spend_3m FROM months m
  LEFT JOIN fact_gtm_spend f ON f.month_date BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month GROUP BY 1),
w AS (
  SELECT m.month, count(o.opportunity_id)::BIGINT AS wins_3m FROM months m
  LEFT JOIN fact_opportunity o ON o.stage_name = 'CLOSED WON' AND o.close_date IS NOT NULL
    AND CAST(date_trunc('month', o.close_date) AS DATE) BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month
  GROUP BY 1)
SELECT s.month, s.spend_3m, w.wins_3m,
       CASE WHEN w.wins_3m = 0 OR s.spend_3m IS NULL THEN NULL ELSE s.spend_3m::DOUBLE / w.wins_3m::DOUBLE END AS cac_3m
FROM s JOIN w ON s.month = w.month
