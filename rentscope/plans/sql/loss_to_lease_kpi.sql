WITH r AS (
  SELECT u.property_id, u.market_rent, u.market_rent - t.monthly_rent AS gap
  FROM rental_units u JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'
  WHERE u.market_rent IS NOT NULL),
s AS (SELECT property_id, SUM(market_rent) AS market_total, SUM(gap) AS gap_total FROM r GROUP BY ROLLUP (property_id))
SELECT property_id, market_total, gap_total,
       gap_total / NULLIF(market_total, 0) * 100 AS loss_to_lease_pct,
       CAST(COALESCE(gap_total / NULLIF(market_total, 0) * 100 > 5, FALSE) AS INTEGER) AS flag
FROM s
