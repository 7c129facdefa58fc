, units AS (
  SELECT month, channel_group, opportunity_id, avg(est_ltv_12m) AS unit_value FROM won_ltv GROUP BY 1, 2, 3),
g AS (
  SELECT u.month, u.channel_group, count(DISTINCT u.opportunity_id)::BIGINT AS wins, avg(u.unit_value) AS avg_ltv_12m,
         s.total_spend AS total_spend_month
  FROM units u LEFT JOIN fact_gtm_spend s ON s.month_date = u.month
  GROUP BY u.month, u.channel_group, s.total_spend)
SELECT month, channel_group, wins, avg_ltv_12m AS avg_ltv_12m, total_spend_month,
       CASE WHEN total_spend_month IS NULL THEN NULL
             ELSE total_spend_month::DOUBLE / (sum(wins) OVER (PARTITION BY month, total_spend_month))::DOUBLE END AS naive_cac
FROM g
