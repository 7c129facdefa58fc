, cuisines AS (SELECT DISTINCT lead_id, unnest(cuisine_types) AS cuisine FROM stg_leads)
SELECT c.cuisine, count(*)::BIGINT AS wins, avg(w.est_ltv_12m) AS avg_ltv_12m
FROM won_ltv w JOIN cuisines c ON c.lead_id = w.lead_id
WHERE w.lead_id IS NOT NULL GROUP BY 1
