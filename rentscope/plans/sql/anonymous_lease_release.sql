WITH l AS (SELECT t.tenant_id, lower(trim(p.city)) AS city, p.property_type, u.unit_type, CAST(year(t.lease_start) AS INT) AS start_year,
    CAST(round(CAST(t.monthly_rent AS DECIMAL(18,4)) / 100) * 100 AS DOUBLE) AS monthly_rent
  FROM tenants t JOIN rental_units u USING (unit_id) JOIN rental_properties p USING (property_id)),
l1 AS (SELECT *, COUNT(*) OVER (PARTITION BY city, property_type, unit_type, start_year) >= 10 AS ok FROM l),
l2 AS (SELECT * EXCLUDE ok, COUNT(*) OVER (PARTITION BY property_type, unit_type, start_year) >= 10 AS ok FROM l1 WHERE NOT ok),
l3 AS (SELECT * EXCLUDE ok, COUNT(*) OVER (PARTITION BY unit_type, start_year) >= 10 AS ok FROM l2 WHERE NOT ok),
l4 AS (SELECT * EXCLUDE ok, COUNT(*) OVER (PARTITION BY unit_type) >= 10 AS ok FROM l3 WHERE NOT ok)
SELECT 1 AS detail_level, city, property_type, unit_type, start_year, monthly_rent FROM l1 WHERE ok
UNION ALL SELECT 2, NULL, property_type, unit_type, start_year, monthly_rent FROM l2 WHERE ok
UNION ALL SELECT 3, NULL, NULL, unit_type, start_year, monthly_rent FROM l3 WHERE ok
UNION ALL SELECT 4, NULL, NULL, unit_type, NULL, monthly_rent FROM l4 WHERE ok
