SELECT DISTINCT opportunity_id FROM fact_opportunity WHERE stage_name = 'CLOSED WON'
AND opportunity_id NOT IN (SELECT converted_opportunity_id FROM fact_lead WHERE converted_opportunity_id IS NOT NULL)
