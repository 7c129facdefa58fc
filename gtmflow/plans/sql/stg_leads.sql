SELECT * FROM stg_leads
