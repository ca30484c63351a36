WITH m AS (SELECT period_month, CAST(ROUND(CAST(((CAST((SUM(amount_paid)) AS DOUBLE) / NULLIF(CAST((SUM(amount_due)) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS collection_rate_pct
           FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY period_month)
SELECT period_month, collection_rate_pct, CAST(COALESCE(collection_rate_pct > 96, FALSE) AS INTEGER) AS meets_target FROM m
