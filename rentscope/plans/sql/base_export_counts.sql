SELECT 'rental_properties' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM rental_properties
UNION ALL
SELECT 'rental_units' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM rental_units
UNION ALL
SELECT 'tenants' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM tenants
UNION ALL
SELECT 'rent_roll' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM rent_roll
UNION ALL
SELECT 'maintenance' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM maintenance
UNION ALL
SELECT 'occupancy_monthly' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM occupancy_monthly
