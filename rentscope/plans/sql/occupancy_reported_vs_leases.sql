WITH up AS (SELECT property_id, COUNT(*) AS total_units, AVG(market_rent) AS mm FROM rental_units GROUP BY property_id),
cov AS (
  SELECT u.property_id, mo.ms, COUNT(*) AS occ, AVG(t.monthly_rent) AS ma
  FROM tenants t JOIN rental_units u ON u.unit_id = t.unit_id
  JOIN (SELECT CAST(m AS DATE) AS ms FROM generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m)) mo ON t.lease_start <= mo.ms AND mo.ms <= t.lease_end
  GROUP BY u.property_id, mo.ms),
snap AS (
  SELECT up.property_id, strftime(mo0.ms, '%Y-%m') AS period_month, CAST(up.total_units AS BIGINT) AS total_units,
         CAST(COALESCE(cov.occ, 0) AS BIGINT) AS occupied_units, CAST(up.total_units - COALESCE(cov.occ, 0) AS BIGINT) AS vacant_units,
         CAST(ROUND(CAST(((CAST((COALESCE(cov.occ, 0)) AS DOUBLE) / NULLIF(CAST((up.total_units) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS occupancy_rate,
         CAST(ROUND(CAST((up.mm) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_market_rent, CAST(ROUND(CAST((cov.ma) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_actual_rent
  FROM (SELECT up.*, CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS ms FROM up) mo0
  JOIN up ON up.property_id = mo0.property_id
  LEFT JOIN cov ON cov.property_id = up.property_id AND cov.ms = mo0.ms)
SELECT COALESCE(o.property_id, s.property_id) AS property_id, COALESCE(o.period_month, s.period_month) AS period_month,
       o.occ_id, o.occupied_units AS reported_occupied, s.occupied_units AS derived_occupied,
       o.occupied_units - s.occupied_units AS difference, o.occupancy_rate AS reported_rate, s.occupancy_rate AS derived_rate
FROM occupancy_monthly o FULL OUTER JOIN snap s ON s.property_id = o.property_id AND s.period_month = o.period_month
