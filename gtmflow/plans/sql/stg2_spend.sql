SELECT * FROM stg2_spend
