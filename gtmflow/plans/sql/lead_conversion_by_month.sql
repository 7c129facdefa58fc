, ids AS (SELECT opportunity_id, max(CASE WHEN stage_name = 'CLOSED WON' THEN 1 ELSE 0 END) AS won FROM fact_opportunity GROUP BY 1)
SELECT CAST(date_trunc('month', l.form_submission_date) AS DATE) AS month, count(*)::BIGINT AS leads,
       count(i.opportunity_id)::BIGINT AS converted, count(*) FILTER (WHERE i.won = 1)::BIGINT AS won
FROM fact_lead l LEFT JOIN ids i ON l.converted_opportunity_id = i.opportunity_id GROUP BY 1
