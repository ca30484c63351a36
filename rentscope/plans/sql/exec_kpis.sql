WITH j AS (
  SELECT u.unit_id, u.property_id, u.unit_type, u.market_rent, t.tenant_id, t.monthly_rent
  FROM rental_units u
  JOIN rental_properties p ON p.property_id = u.property_id
  LEFT JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'),
s AS (SELECT COUNT(DISTINCT property_id) AS np, COUNT(DISTINCT unit_id) AS nu, COUNT(DISTINCT tenant_id) AS occ,
             AVG(market_rent) AS mm, AVG(monthly_rent) AS ma, SUM(monthly_rent) AS rs FROM j)
SELECT CAST(np AS BIGINT) AS total_props, CAST(nu AS BIGINT) AS total_units, CAST(occ AS BIGINT) AS occupied,
       CAST(ROUND(CAST(((CAST((occ) AS DOUBLE) / NULLIF(CAST((nu) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS occ_pct, CAST(ROUND(CAST((mm) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_mkt, CAST(ROUND(CAST((ma) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_actual, CAST(ROUND(CAST((rs) AS DECIMAL(30,8)), 0) AS DOUBLE) AS monthly_rev
FROM s
