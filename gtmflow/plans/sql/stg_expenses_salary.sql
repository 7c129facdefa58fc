SELECT * FROM stg_expenses_salary
