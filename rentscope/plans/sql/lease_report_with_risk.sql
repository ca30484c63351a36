WITH l AS (
  SELECT t.tenant_id, t.full_name, t.lease_start, t.lease_end, t.monthly_rent, t.status, u.unit_number, u.unit_type,
         u.property_id, p.name AS property, p.city, CAST(t.lease_end - DATE '2025-07-01' AS INTEGER) AS d
  FROM tenants t JOIN rental_units u ON u.unit_id = t.unit_id JOIN rental_properties p ON p.property_id = u.property_id
  WHERE t.status = 'Active'),
detail AS (
  SELECT tenant_id, property, city, full_name AS tenant, unit_number, unit_type, monthly_rent, lease_end,
         d AS days_to_expiry, CASE WHEN d < 0 THEN 'Expired' WHEN d <= 30 THEN '0-30 Days' WHEN d <= 60 THEN '31-60 Days' ELSE '61-90 Days' END AS expiry_bucket, status
  FROM l WHERE d <= 90), pb0 AS (
  SELECT tenant_id, COUNT(*) AS total_charges,
         COUNT(*) FILTER (WHERE status = 'Paid') AS paid_count,
         COUNT(*) FILTER (WHERE status = 'Partial') AS partial_count,
         COUNT(*) FILTER (WHERE status = 'Delinquent') AS delinquent_count,
         SUM(amount_due) AS total_due, SUM(amount_paid) AS total_paid
  FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY tenant_id),
pb1 AS (SELECT *, CAST(ROUND(CAST(((CAST((paid_count) AS DOUBLE) / NULLIF(CAST((total_charges) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS payment_reliability FROM pb0),
pb2 AS (SELECT *, CAST(ROUND(CAST((LEAST(100.0, GREATEST(0.0, 30 * delinquent_count + 10 * partial_count + 0.6 * (100.0 - payment_reliability)))) AS DECIMAL(30,8)), 1) AS DOUBLE) AS delinquency_risk_score FROM pb1),
pb AS (
  SELECT CAST(tenant_id AS BIGINT) AS tenant_id, CAST(total_charges AS BIGINT) AS total_charges,
         CAST(paid_count AS BIGINT) AS paid_count, CAST(partial_count AS BIGINT) AS partial_count,
         CAST(delinquent_count AS BIGINT) AS delinquent_count, total_due, total_paid,
         CAST(ROUND(CAST(((CAST((total_paid) AS DOUBLE) / NULLIF(CAST((total_due) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS collection_rate, payment_reliability, delinquency_risk_score,
         CASE WHEN delinquency_risk_score > -1 AND delinquency_risk_score <= 10 THEN 'Low Risk'
              WHEN delinquency_risk_score > 10 AND delinquency_risk_score <= 30 THEN 'Medium Risk'
              WHEN delinquency_risk_score > 30 AND delinquency_risk_score <= 60 THEN 'High Risk'
              WHEN delinquency_risk_score > 60 AND delinquency_risk_score <= 100 THEN 'Critical' END AS risk_tier
  FROM pb2),
ft AS (
  SELECT t.tenant_id, CAST(t.lease_end - t.lease_start AS INTEGER) AS lease_duration_days,
         CAST(t.lease_end - DATE '2025-07-01' AS INTEGER) AS days_to_expiry,
         CASE WHEN t.lease_end < DATE '2025-07-01' THEN 1 ELSE 0 END AS lease_expired,
         u.market_rent, u.unit_type, u.market_rent - t.monthly_rent AS loss_to_lease,
         CAST(ROUND(CAST(((CAST((u.market_rent - t.monthly_rent) AS DOUBLE) / NULLIF(CAST((u.market_rent) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS loss_to_lease_pct,
         pb.total_charges, pb.delinquency_risk_score, pb.risk_tier
  FROM tenants t LEFT JOIN rental_units u ON u.unit_id = t.unit_id LEFT JOIN pb ON pb.tenant_id = t.tenant_id),
ftx AS (
  SELECT tenant_id, lease_duration_days, days_to_expiry, lease_expired,
         CASE WHEN days_to_expiry < 0 THEN 'Expired' WHEN days_to_expiry <= 30 THEN '0-30 Days'
              WHEN days_to_expiry <= 60 THEN '31-60 Days' WHEN days_to_expiry <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS expiry_bucket,
         CASE WHEN lease_duration_days < 180 THEN 'Short-Term (<6mo)' WHEN lease_duration_days <= 365 THEN 'Standard (6-12mo)'
              ELSE 'Long-Term (>12mo)' END AS lease_term_type,
         market_rent, unit_type, loss_to_lease, loss_to_lease_pct,
         CAST(COALESCE(loss_to_lease_pct > 5, FALSE) AS INTEGER) AS concession_flag,
         total_charges, delinquency_risk_score, risk_tier
  FROM ft)
SELECT d.tenant_id, d.property, d.tenant, d.unit_number, d.lease_end, d.days_to_expiry, d.expiry_bucket, d.monthly_rent,
       f.delinquency_risk_score, f.risk_tier
FROM detail d LEFT JOIN ftx f ON f.tenant_id = d.tenant_id
