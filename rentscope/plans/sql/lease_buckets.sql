WITH a AS (SELECT CAST(lease_end - DATE '2025-07-01' AS INTEGER) AS d, monthly_rent FROM tenants WHERE status = 'Active')
SELECT CAST(COUNT(*) FILTER (WHERE d BETWEEN 0 AND 30) AS BIGINT) AS d30,
       CAST(COUNT(*) FILTER (WHERE d BETWEEN 31 AND 60) AS BIGINT) AS d60,
       CAST(COUNT(*) FILTER (WHERE d BETWEEN 61 AND 90) AS BIGINT) AS d90,
       COALESCE(CAST(ROUND(CAST((SUM(CASE WHEN d BETWEEN 0 AND 90 THEN monthly_rent END)) AS DECIMAL(30,8)), 0) AS DOUBLE), 0.0) AS at_risk
FROM a
