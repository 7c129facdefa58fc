SELECT * FROM fact_lead
