, w AS (SELECT DISTINCT opportunity_id FROM fact_opportunity WHERE stage_name = 'CLOSED WON')
SELECT w.opportunity_id, count(*)::BIGINT AS lead_rows, count(DISTINCT l.lead_id)::BIGINT AS distinct_leads
FROM w JOIN fact_lead l ON l.converted_opportunity_id = w.opportunity_id
GROUP BY 1 HAVING count(*) >= 2
