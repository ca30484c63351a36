WITH r AS (
  SELECT u.unit_id, t.tenant_id, u.property_id, p.name, u.status, u.market_rent, u.sqft, p.year_built,
         COALESCE(t.monthly_rent, 0.0) AS actual_rent
  FROM rental_units u LEFT JOIN rental_properties p ON p.property_id = u.property_id
  LEFT JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active')
SELECT unit_id, tenant_id, property_id, name, CASE WHEN status = 'Vacant' THEN 1 ELSE 0 END AS is_vacant,
       market_rent * 12 AS annual_market_revenue,
       CAST(ROUND(CAST((market_rent / NULLIF(CAST(sqft AS DOUBLE), 0)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS rent_per_sqft,
       CAST(2025 - year_built AS INTEGER) AS property_age,
       CAST(COALESCE(2025 - year_built > 8, FALSE) AS INTEGER) AS needs_attention,
       CASE WHEN market_rent > 0 AND market_rent <= 1500 THEN 'Economy' WHEN market_rent > 1500 AND market_rent <= 2000 THEN 'Mid-Range' WHEN market_rent > 2000 AND market_rent <= 2500 THEN 'Premium' WHEN market_rent > 2500 AND market_rent <= 9999 THEN 'Luxury' END AS rent_tier, actual_rent, market_rent - actual_rent AS loss_to_lease,
       CASE WHEN actual_rent > 0 THEN 'Occupied' ELSE 'Vacant' END AS occupancy_status
FROM r
