SELECT DISTINCT lead_id, converted_opportunity_id FROM fact_lead
WHERE converted_opportunity_id IS NOT NULL AND converted_opportunity_id NOT IN (SELECT opportunity_id FROM fact_opportunity WHERE opportunity_id IS NOT NULL)
