WITH pr0 AS (
  SELECT property_id, SUM(amount_due) AS gross_potential_rent, SUM(amount_paid) AS collected_rent
  FROM (SELECT DISTINCT * FROM rent_roll) c WHERE period_month = (SELECT MAX(period_month) FROM rent_roll) GROUP BY property_id),
pr AS (
  SELECT property_id, gross_potential_rent, collected_rent,
         CAST(ROUND(CAST(((CAST((collected_rent) AS DOUBLE) / NULLIF(CAST((gross_potential_rent) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS collection_rate_pct,
         CAST(ROUND(CAST((gross_potential_rent - collected_rent) AS DECIMAL(30,8)), 0) AS DOUBLE) AS uncollected
  FROM pr0)
SELECT * FROM pr
