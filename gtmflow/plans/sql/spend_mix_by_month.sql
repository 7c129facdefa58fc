SELECT month_date, sum(advertising)::DECIMAL(22,2) AS advertising, sum(outbound_comp)::DECIMAL(22,2) AS outbound_comp,
       sum(inbound_comp)::DECIMAL(22,2) AS inbound_comp, sum(total_spend)::DECIMAL(24,2) AS total_spend,
       CASE WHEN sum(total_spend) = 0 THEN NULL ELSE sum(advertising)::DOUBLE / sum(total_spend)::DOUBLE END AS advertising_share
FROM fact_gtm_spend GROUP BY month_date
