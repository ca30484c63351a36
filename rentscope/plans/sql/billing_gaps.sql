WITH months AS (SELECT CAST(m AS DATE) AS ms FROM generate_series((SELECT CAST(MIN(period_month) || '-01' AS DATE) FROM rent_roll), (SELECT CAST(MAX(period_month) || '-01' AS DATE) FROM rent_roll), INTERVAL 1 MONTH) g(m)),
expected AS (
  SELECT t.tenant_id, strftime(ms, '%Y-%m') AS period_month, t.monthly_rent AS expected_due
  FROM tenants t JOIN months ON ms >= t.lease_start AND ms <= t.lease_end + 30),
billed AS (
  SELECT tenant_id, period_month, SUM(amount_due) AS billed_due FROM (SELECT DISTINCT * FROM rent_roll) c
  GROUP BY tenant_id, period_month)
SELECT COALESCE(e.tenant_id, b.tenant_id) AS tenant_id, COALESCE(e.period_month, b.period_month) AS period_month,
       e.expected_due, b.billed_due, CASE WHEN b.billed_due IS NULL THEN 'missing' ELSE 'unscheduled' END AS gap_type
FROM expected e FULL OUTER JOIN billed b ON b.tenant_id = e.tenant_id AND b.period_month = e.period_month
WHERE b.billed_due IS NULL OR e.expected_due IS NULL
