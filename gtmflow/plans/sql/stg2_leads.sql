SELECT * FROM stg2_leads
