WITH lu AS (
  SELECT u.property_id, p.name AS property, p.city, u.unit_type, u.market_rent,
         CASE WHEN u.market_rent IS NOT NULL THEN t.monthly_rent END AS actual_known,
         u.market_rent - t.monthly_rent AS gap
  FROM rental_units u JOIN rental_properties p ON p.property_id = u.property_id
  JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'),
a3 AS (SELECT property_id, property, unit_type, COALESCE(CAST(ROUND(CAST((12 * SUM(gap)) AS DECIMAL(30,8)), 0) AS DOUBLE), 0.0) AS g FROM lu GROUP BY property_id, property, unit_type)
SELECT property_id, property,
       COALESCE(SUM(CASE WHEN unit_type = 'Studio' THEN g END), 0.0) AS gap_studio,
       COALESCE(SUM(CASE WHEN unit_type = '1BR/1BA' THEN g END), 0.0) AS gap_1br_1ba,
       COALESCE(SUM(CASE WHEN unit_type = '2BR/1BA' THEN g END), 0.0) AS gap_2br_1ba,
       COALESCE(SUM(CASE WHEN unit_type = '2BR/2BA' THEN g END), 0.0) AS gap_2br_2ba,
       COALESCE(SUM(CASE WHEN unit_type = '3BR/2BA' THEN g END), 0.0) AS gap_3br_2ba,
       SUM(g) AS total
FROM a3 GROUP BY property_id, property
