, items AS (SELECT DISTINCT lead_id, unnest(marketplaces_used) AS marketplace FROM stg_leads),
conv AS (SELECT lead_id, max(CASE WHEN converted_opportunity_id IS NOT NULL THEN 1 ELSE 0 END) AS c FROM stg_leads GROUP BY 1)
SELECT i.marketplace, count(*)::BIGINT AS leads, sum(c.c)::BIGINT AS converted
FROM items i JOIN conv c ON i.lead_id = c.lead_id GROUP BY 1
