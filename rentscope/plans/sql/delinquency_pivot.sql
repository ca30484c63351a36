WITH rows AS (
  SELECT c.*, t.full_name AS tenant, t.lease_start, t.lease_end, t.monthly_rent,
         u.unit_number, u.unit_type, u.market_rent, p.name AS property, p.city
  FROM (SELECT DISTINCT * FROM rent_roll) c
  JOIN tenants t ON t.tenant_id = c.tenant_id
  JOIN rental_units u ON u.unit_id = c.unit_id
  JOIN rental_properties p ON p.property_id = c.property_id
  WHERE c.period_month = (SELECT MAX(period_month) FROM rent_roll)),
d AS (SELECT property_id, property, status, CAST(ROUND(CAST((amount_due - amount_paid) AS DECIMAL(30,8)), 0) AS DOUBLE) AS balance_owed FROM rows WHERE status IN ('Delinquent', 'Partial'))
SELECT property_id, property,
       CAST(COUNT(*) FILTER (WHERE status = 'Delinquent') AS BIGINT) AS delinquent_accounts,
       CAST(COUNT(*) FILTER (WHERE status = 'Partial') AS BIGINT) AS partial_accounts,
       COALESCE(SUM(CASE WHEN status = 'Delinquent' THEN balance_owed END), 0.0) AS delinquent_owed,
       COALESCE(SUM(CASE WHEN status = 'Partial' THEN balance_owed END), 0.0) AS partial_owed
FROM d GROUP BY property_id, property
