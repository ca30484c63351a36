SELECT 'occupancy_range' AS rule, 'occupancy_monthly' AS table_name, occ_id AS row_key, occupancy_rate AS value
FROM occupancy_monthly WHERE occupancy_rate < 0 OR occupancy_rate > 100
UNION ALL
SELECT 'paid_over_due', 'rent_roll', payment_id, amount_paid - amount_due FROM (SELECT DISTINCT * FROM rent_roll) c WHERE amount_paid > amount_due
