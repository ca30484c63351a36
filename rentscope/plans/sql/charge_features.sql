WITH c AS (
  SELECT x.*, CAST(x.period_month || '-01' AS DATE) AS period_dt, p.name, p.city, u.unit_type
  FROM (SELECT DISTINCT * FROM rent_roll) x LEFT JOIN rental_properties p ON p.property_id = x.property_id LEFT JOIN rental_units u ON u.unit_id = x.unit_id),
d AS (SELECT *, CAST(payment_date - period_dt AS INTEGER) AS days_to_pay FROM c)
SELECT payment_id, property_id, period_month, period_dt, days_to_pay,
       CASE WHEN status = 'Paid' THEN 1 ELSE 0 END AS is_paid, CASE WHEN status = 'Delinquent' THEN 1 ELSE 0 END AS is_delinquent,
       CASE WHEN status = 'Partial' THEN 1 ELSE 0 END AS is_partial, CAST(ROUND(CAST((amount_due - amount_paid) AS DECIMAL(30,8)), 2) AS DOUBLE) AS balance_owed,
       CAST(COALESCE(days_to_pay > 5, FALSE) AS INTEGER) AS late_flag,
       'Q' || CAST(quarter(period_dt) AS VARCHAR) || ' ' || CAST(year(period_dt) AS VARCHAR) AS quarter, name, city, unit_type
FROM d
