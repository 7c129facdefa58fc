SELECT * FROM stg2_opportunities
