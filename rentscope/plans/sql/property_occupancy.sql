WITH po0 AS (
  SELECT u.property_id, COUNT(*) AS n, COUNT(t.monthly_rent) AS occ, AVG(u.market_rent) AS mm, AVG(t.monthly_rent) AS ma,
         SUM(u.sqft) AS sq
  FROM rental_units u LEFT JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'
  GROUP BY u.property_id),
po1 AS (SELECT *, CAST(ROUND(CAST(((CAST((occ) AS DOUBLE) / NULLIF(CAST((n) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS occupancy_rate FROM po0),
po AS (
  SELECT property_id, CAST(n AS BIGINT) AS total_units_counted, CAST(occ AS BIGINT) AS occupied_units,
         mm AS avg_market_rent, ma AS avg_actual_rent, CAST(sq AS BIGINT) AS total_sqft, occupancy_rate,
         CAST(ROUND(CAST((100.0 - occupancy_rate) AS DECIMAL(30,8)), 1) AS DOUBLE) AS vacancy_rate, CAST(ROUND(CAST(((CAST((mm - ma) AS DOUBLE) / NULLIF(CAST((mm) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS loss_to_lease_pct
  FROM po1)
SELECT * FROM po
