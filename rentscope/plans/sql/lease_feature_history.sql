WITH charges AS (SELECT DISTINCT payment_id, tenant_id, CAST(period_month || '-01' AS DATE) AS m, CAST(amount_due AS DECIMAL(30,8)) AS due FROM rent_roll),
posted AS (SELECT DISTINCT posting_id, payment_id, CAST(amount AS DECIMAL(30,8)) AS amount, ingest_time FROM payment_postings),
dates AS (SELECT DISTINCT c.tenant_id, c.m, t.unit_id, t.lease_end FROM charges c JOIN tenants t USING (tenant_id)
          WHERE c.m BETWEEN DATE '2022-01-01' AND DATE '2025-06-01'),
balances AS (
  SELECT d.tenant_id, d.m, c.payment_id, c.m AS charged, c.due
    - COALESCE(SUM(p.amount) FILTER (p.ingest_time < CASE WHEN c.m = d.m THEN d.m + INTERVAL 1 MONTH ELSE d.m END), 0) AS owed
  FROM dates d JOIN charges c ON c.tenant_id = d.tenant_id AND c.m <= d.m LEFT JOIN posted p ON p.payment_id = c.payment_id
  GROUP BY d.tenant_id, d.m, c.payment_id, c.m, c.due),
sums AS (
  SELECT tenant_id, m, COUNT(*) FILTER (charged < m) AS prior_charges, COUNT(*) FILTER (charged < m AND ROUND(owed, 2) > 0) AS prior_open,
    COALESCE(SUM(ROUND(owed, 2)) FILTER (charged < m AND ROUND(owed, 2) > 0), 0) AS prior_owed,
    CASE WHEN ROUND(SUM(owed) FILTER (charged = m), 2) > 0 THEN 1 ELSE 0 END AS missed
  FROM balances GROUP BY tenant_id, m),
tickets AS (
  SELECT d.tenant_id, d.m, COUNT(*) AS open_tickets FROM dates d JOIN maintenance k ON k.unit_id = d.unit_id
    AND k.open_date < d.m AND (k.close_date IS NULL OR k.close_date >= d.m) GROUP BY d.tenant_id, d.m)
SELECT d.tenant_id, strftime(d.m, '%Y-%m') AS period_month, CAST(d.lease_end - d.m AS INT) AS days_to_expiry, s.prior_charges, s.prior_open,
  CAST(s.prior_owed AS DOUBLE) AS prior_owed, COALESCE(k.open_tickets, 0) AS open_tickets, s.missed
FROM dates d JOIN sums s USING (tenant_id, m) LEFT JOIN tickets k USING (tenant_id, m)
