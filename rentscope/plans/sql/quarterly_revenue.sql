WITH c AS (
  SELECT *, CAST(period_month || '-01' AS DATE) AS d FROM (SELECT DISTINCT * FROM rent_roll) x),
q AS (
  SELECT *, 'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS quarter,
         CAST(date_trunc('quarter', d) AS DATE) AS quarter_start FROM c)
SELECT quarter, quarter_start, CAST(ROUND(CAST((SUM(amount_due)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS gross_potential_rent, CAST(ROUND(CAST((SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS collected_rent,
       CAST(ROUND(CAST((SUM(amount_due) - SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS uncollected,
       CAST(ROUND(CAST(((CAST((SUM(amount_paid)) AS DOUBLE) / NULLIF(CAST((SUM(amount_due)) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS collection_rate_pct
FROM q GROUP BY quarter, quarter_start
