SELECT t.tenant_id, t.unit_id, strftime(ms, '%Y-%m') AS period_month, t.monthly_rent AS amount_due
FROM tenants t JOIN (SELECT CAST(m AS DATE) AS ms FROM generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m)) mo ON mo.ms >= t.lease_start AND mo.ms <= t.lease_end + 30
