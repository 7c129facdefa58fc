, places AS (SELECT b, p FROM range(3) r(b), range(5) s(p)),
ids AS (SELECT DISTINCT opportunity_id AS id FROM fact_opportunity UNION SELECT DISTINCT converted_opportunity_id FROM fact_lead),
checks AS (
  SELECT id, b, sum(CASE WHEN substr(id, 5 * b + p + 1, 1) BETWEEN 'A' AND 'Z' THEN 1 << p ELSE 0 END)::INTEGER AS n
  FROM ids, places WHERE regexp_full_match(id, '[A-Za-z0-9]{15}') GROUP BY 1, 2),
full_ids AS (
  SELECT i.id, i.id || coalesce(string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ012345', n + 1, 1), '' ORDER BY b), '') AS whole
  FROM ids i LEFT JOIN checks c ON i.id = c.id GROUP BY i.id)
SELECT DISTINCT l.lead_id, l.converted_opportunity_id, o.opportunity_id AS repaired_id
FROM fact_lead l JOIN full_ids f ON f.id = l.converted_opportunity_id
LEFT JOIN (SELECT DISTINCT g.whole, p.opportunity_id FROM fact_opportunity p JOIN full_ids g ON g.id = p.opportunity_id) o ON o.whole = f.whole
WHERE l.converted_opportunity_id NOT IN (SELECT opportunity_id FROM fact_opportunity)
