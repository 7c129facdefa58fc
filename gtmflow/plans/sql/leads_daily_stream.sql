SELECT CASE WHEN form_submission_date IS NULL THEN NULL
            ELSE strptime('20' || right(form_submission_date, 8), '%Y-%m-%d')::DATE END AS day,
       count(*)::BIGINT AS rows, count(DISTINCT lead_id)::BIGINT AS leads
FROM leads GROUP BY 1
