SELECT * FROM fact_gtm_spend
