SELECT period_month, CAST(ROUND(CAST((SUM(amount_due)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS gpr, CAST(ROUND(CAST((SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS collected,
       CAST(ROUND(CAST((SUM(amount_due) - SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS uncollected,
       CAST(ROUND(CAST(((CAST((SUM(amount_paid)) AS DOUBLE) / NULLIF(CAST((SUM(amount_due)) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS coll_rate
FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY period_month
