SELECT month, channel_group, total_spend_month,
       CASE WHEN naive_cac IS NULL OR avg_ltv_12m IS NULL OR avg_ltv_12m = 0 THEN NULL ELSE naive_cac / (avg_ltv_12m / 12.0) END AS payback_months
FROM cac_ltv
