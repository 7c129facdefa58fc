, a AS (SELECT month, count(*) AS n FROM stg_expenses_advertising GROUP BY 1),
s AS (SELECT month, count(*) AS n FROM stg_expenses_salary GROUP BY 1)
SELECT coalesce(a.month, s.month) AS month, coalesce(a.n, 0)::BIGINT AS advertising_rows, coalesce(s.n, 0)::BIGINT AS salary_rows
FROM a FULL OUTER JOIN s ON a.month = s.month
WHERE coalesce(a.n, 0) <> 1 OR coalesce(s.n, 0) <> 1
