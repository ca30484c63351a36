SELECT o.occ_id, o.period_month, p.name AS property, o.total_units, o.occupied_units, o.occupancy_rate,
       o.avg_market_rent, o.avg_actual_rent
FROM occupancy_monthly o JOIN rental_properties p ON p.property_id = o.property_id
WHERE o.period_month >= strftime(CAST(DATE '2025-07-01' - INTERVAL 6 MONTH AS DATE), '%Y-%m-%d')
