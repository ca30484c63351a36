WITH lu AS (
  SELECT u.property_id, p.name AS property, p.city, u.unit_type, u.market_rent,
         CASE WHEN u.market_rent IS NOT NULL THEN t.monthly_rent END AS actual_known,
         u.market_rent - t.monthly_rent AS gap
  FROM rental_units u JOIN rental_properties p ON p.property_id = u.property_id
  JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active')
SELECT property_id, property, unit_type, CAST(COUNT(*) AS BIGINT) AS unit_count,
       CAST(ROUND(CAST((AVG(market_rent)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_market_rent, CAST(ROUND(CAST((AVG(actual_known)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_actual_rent,
       CAST(ROUND(CAST((AVG(gap)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_loss_to_lease, CAST(ROUND(CAST((12 * SUM(gap)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS annual_gap
FROM lu GROUP BY property_id, property, unit_type
