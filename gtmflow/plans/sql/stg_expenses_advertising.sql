SELECT * FROM stg_expenses_advertising
