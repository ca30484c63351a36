SELECT period_month, CAST(COUNT(*) AS BIGINT) AS charges, SUM(amount_due) AS amount_due_total FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY period_month
