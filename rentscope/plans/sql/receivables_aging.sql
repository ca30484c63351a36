WITH c AS (
  SELECT property_id, amount_due - amount_paid AS owed,
         CAST(DATE '2025-07-01' - CAST(period_month || '-01' AS DATE) AS INTEGER) AS age
  FROM (SELECT DISTINCT * FROM rent_roll) x WHERE amount_due - amount_paid > 0),
b AS (
  SELECT property_id, owed,
         CASE WHEN age < 0 THEN 'Not Due' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
              WHEN age <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket
  FROM c)
SELECT b.property_id, p.name AS property, aging_bucket, CAST(COUNT(*) AS BIGINT) AS charges,
       CAST(ROUND(CAST(SUM(owed) AS DECIMAL(30,8)), 2) AS DOUBLE) AS balance_owed
FROM b LEFT JOIN rental_properties p ON p.property_id = b.property_id
GROUP BY b.property_id, p.name, aging_bucket
