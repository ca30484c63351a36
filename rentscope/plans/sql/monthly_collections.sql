SELECT period_month, CAST(COUNT(*) AS BIGINT) AS total_charges,
       CAST(ROUND(CAST((SUM(amount_due)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS gross_potential_rent, CAST(ROUND(CAST((SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS collected_rent,
       CAST(ROUND(CAST((SUM(amount_due) - SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS uncollected,
       CAST(ROUND(CAST(((CAST((SUM(amount_paid)) AS DOUBLE) / NULLIF(CAST((SUM(amount_due)) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS collection_rate_pct,
       CAST(COUNT(*) FILTER (WHERE status = 'Delinquent') AS BIGINT) AS delinquent_count,
       CAST(COUNT(*) FILTER (WHERE status = 'Partial') AS BIGINT) AS partial_count
FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY period_month
