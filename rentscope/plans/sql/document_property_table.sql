WITH j AS (
  SELECT u.unit_id, u.property_id, u.unit_type, u.market_rent, t.tenant_id, t.monthly_rent
  FROM rental_units u
  JOIN rental_properties p ON p.property_id = u.property_id
  LEFT JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'),
kp AS (
  SELECT s.property_id, p.name AS property, p.city, p.property_type, p.total_units, CAST(occ AS BIGINT) AS occupied,
         CAST(ROUND(CAST(((CAST((occ) AS DOUBLE) / NULLIF(CAST((p.total_units) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS occupancy_pct, CAST(ROUND(CAST((mm) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_market_rent,
         CAST(ROUND(CAST((ma) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_actual_rent, CAST(ROUND(CAST((rs) AS DECIMAL(30,8)), 0) AS DOUBLE) AS monthly_revenue
  FROM (SELECT property_id, COUNT(tenant_id) AS occ, AVG(market_rent) AS mm, AVG(monthly_rent) AS ma, SUM(monthly_rent) AS rs
        FROM j GROUP BY property_id) s JOIN rental_properties p ON p.property_id = s.property_id)
SELECT property_id, property AS name, city, property_type, total_units, occupied, occupancy_pct AS occ_pct,
       avg_market_rent AS avg_mkt_rent, monthly_revenue AS monthly_rev
FROM kp
