SELECT account_id, count(DISTINCT opportunity_id)::BIGINT AS opportunities,
       count(DISTINCT CASE WHEN stage_name = 'CLOSED WON' THEN opportunity_id END)::BIGINT AS wins, min(created_date) AS first_created
FROM fact_opportunity GROUP BY 1
