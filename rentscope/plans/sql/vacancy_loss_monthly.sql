WITH expanded AS (
  SELECT u.unit_id, u.property_id, u.market_rent,
         CAST(unnest(generate_series((SELECT CAST(MIN(period_month) || '-01' AS DATE) FROM rent_roll), (SELECT CAST(MAX(period_month) || '-01' AS DATE) FROM rent_roll), INTERVAL 1 MONTH)) AS DATE) AS ms
  FROM rental_units u),
units_months AS (
  SELECT e.*, EXISTS (SELECT 1 FROM tenants t WHERE t.unit_id = e.unit_id AND t.lease_start <= e.ms AND e.ms <= t.lease_end) AS covered
  FROM expanded e)
SELECT property_id, strftime(ms, '%Y-%m') AS period_month, CAST(COUNT(*) AS BIGINT) AS total_units,
       CAST(COUNT(*) FILTER (WHERE NOT covered) AS BIGINT) AS vacant_units,
       CAST(ROUND(CAST(COALESCE(SUM(market_rent) FILTER (WHERE NOT covered), 0) AS DECIMAL(30,8)), 0) AS DOUBLE) AS vacancy_loss
FROM units_months GROUP BY property_id, ms
