SELECT * FROM fact_opportunity
