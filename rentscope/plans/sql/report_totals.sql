WITH rows AS (
  SELECT c.*, t.full_name AS tenant, t.lease_start, t.lease_end, t.monthly_rent,
         u.unit_number, u.unit_type, u.market_rent, p.name AS property, p.city
  FROM (SELECT DISTINCT * FROM rent_roll) c
  JOIN tenants t ON t.tenant_id = c.tenant_id
  JOIN rental_units u ON u.unit_id = c.unit_id
  JOIN rental_properties p ON p.property_id = c.property_id
  WHERE c.period_month = (SELECT MAX(period_month) FROM rent_roll)),
a1 AS (SELECT CAST(ROUND(CAST((amount_due - amount_paid) AS DECIMAL(30,8)), 0) AS DOUBLE) AS balance_owed FROM rows WHERE status IN ('Delinquent', 'Partial')),
l AS (
  SELECT t.tenant_id, t.full_name, t.lease_start, t.lease_end, t.monthly_rent, t.status, u.unit_number, u.unit_type,
         u.property_id, p.name AS property, p.city, CAST(t.lease_end - DATE '2025-07-01' AS INTEGER) AS d
  FROM tenants t JOIN rental_units u ON u.unit_id = t.unit_id JOIN rental_properties p ON p.property_id = u.property_id
  WHERE t.status = 'Active'),
detail AS (
  SELECT tenant_id, property, city, full_name AS tenant, unit_number, unit_type, monthly_rent, lease_end,
         d AS days_to_expiry, CASE WHEN d < 0 THEN 'Expired' WHEN d <= 30 THEN '0-30 Days' WHEN d <= 60 THEN '31-60 Days' ELSE '61-90 Days' END AS expiry_bucket, status
  FROM l WHERE d <= 90), lu AS (
  SELECT u.property_id, p.name AS property, p.city, u.unit_type, u.market_rent,
         CASE WHEN u.market_rent IS NOT NULL THEN t.monthly_rent END AS actual_known,
         u.market_rent - t.monthly_rent AS gap
  FROM rental_units u JOIN rental_properties p ON p.property_id = u.property_id
  JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'),
a3 AS (SELECT CAST(ROUND(CAST((12 * SUM(gap)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS g FROM lu GROUP BY property_id, unit_type),
fm AS (
  SELECT m.ticket_id, m.property_id, p.name, p.city, m.category, m.priority, m.status, m.open_date,
         CASE WHEN m.close_date IS NOT NULL THEN CAST(m.close_date - m.open_date AS INTEGER) END AS resolution_days,
         CASE WHEN m.status = 'Open' THEN 1 ELSE 0 END AS is_open,
         COALESCE(CAST(DATE '2025-07-01' - m.open_date AS INTEGER), 0) AS days_open,
         CAST(CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS INTEGER) AS sla_days, m.cost
  FROM maintenance m LEFT JOIN rental_properties p ON p.property_id = m.property_id),
fm2 AS (SELECT *, CAST(COALESCE(is_open = 1 AND days_open > sla_days, FALSE) AS INTEGER) AS sla_breach FROM fm), tk AS (
  SELECT m.*, CASE WHEN close_date IS NOT NULL THEN CAST(close_date - open_date AS INTEGER) END AS res FROM maintenance m),
md AS (
  SELECT tk.property_id, p.name AS property, p.city, category, priority, CAST(COUNT(*) AS BIGINT) AS total_tickets,
         CAST(COUNT(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
         CAST(ROUND(CAST((AVG(res)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS avg_resolution_days, CAST(ROUND(CAST((SUM(cost)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS total_cost,
         CAST(ROUND(CAST((AVG(cost)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_cost_per_ticket
  FROM tk JOIN rental_properties p ON p.property_id = tk.property_id
  GROUP BY tk.property_id, p.name, p.city, category, priority),
c AS (
  SELECT *, CAST(period_month || '-01' AS DATE) AS d FROM (SELECT DISTINCT * FROM rent_roll) x),
q AS (
  SELECT *, 'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS quarter,
         CAST(date_trunc('quarter', d) AS DATE) AS quarter_start FROM c),
bp AS (
  SELECT q.property_id, p.name AS property, quarter, quarter_start,
         CAST(ROUND(CAST((SUM(amount_due)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS gross_potential_rent, CAST(ROUND(CAST((SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS collected_rent,
         CAST(ROUND(CAST((SUM(amount_due) - SUM(amount_paid)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS uncollected,
         CAST(ROUND(CAST(((CAST((SUM(amount_paid)) AS DOUBLE) / NULLIF(CAST((SUM(amount_due)) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS collection_rate_pct
  FROM q JOIN rental_properties p ON p.property_id = q.property_id
  GROUP BY q.property_id, p.name, quarter, quarter_start),
a5 AS (SELECT quarter, SUM(collected_rent) AS c FROM bp GROUP BY quarter)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM a1) AS delinquent_accounts,
       (SELECT SUM(balance_owed) FROM a1) AS delinquency_exposure,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM detail) AS leases_90d,
       (SELECT SUM(monthly_rent) FROM detail) AS revenue_at_risk,
       (SELECT SUM(g) FROM a3) AS annual_gap,
       (SELECT CAST(COALESCE(SUM(sla_breach), 0) AS BIGINT) FROM fm2) AS sla_breaches,
       (SELECT SUM(total_cost) FROM md) AS maintenance_spend,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM a5) AS quarters,
       (SELECT SUM(c) FROM a5) AS collected_total
