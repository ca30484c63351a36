WITH r AS (
  SELECT u.property_id, p.name, u.unit_type
  FROM rental_units u LEFT JOIN rental_properties p ON p.property_id = u.property_id
  LEFT JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active')
SELECT property_id, name,
       CAST(COUNT(*) FILTER (WHERE unit_type = 'Studio') AS DOUBLE) / COUNT(*) * 100 AS pct_studio,
       CAST(COUNT(*) FILTER (WHERE unit_type = '1BR/1BA') AS DOUBLE) / COUNT(*) * 100 AS pct_1br_1ba,
       CAST(COUNT(*) FILTER (WHERE unit_type = '2BR/1BA') AS DOUBLE) / COUNT(*) * 100 AS pct_2br_1ba,
       CAST(COUNT(*) FILTER (WHERE unit_type = '2BR/2BA') AS DOUBLE) / COUNT(*) * 100 AS pct_2br_2ba,
       CAST(COUNT(*) FILTER (WHERE unit_type = '3BR/2BA') AS DOUBLE) / COUNT(*) * 100 AS pct_3br_2ba
FROM r GROUP BY property_id, name
