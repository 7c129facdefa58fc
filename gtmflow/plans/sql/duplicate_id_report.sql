SELECT 'stg_leads' AS table_name, lead_id AS record_id, count(*)::BIGINT AS rows FROM stg_leads GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'stg_opportunities', opportunity_id, count(*)::BIGINT FROM stg_opportunities GROUP BY 2 HAVING count(*) >= 2
