WITH fm AS (
  SELECT m.ticket_id, m.property_id, p.name, p.city, m.category, m.priority, m.status, m.open_date,
         CASE WHEN m.close_date IS NOT NULL THEN CAST(m.close_date - m.open_date AS INTEGER) END AS resolution_days,
         CASE WHEN m.status = 'Open' THEN 1 ELSE 0 END AS is_open,
         COALESCE(CAST(DATE '2025-07-01' - m.open_date AS INTEGER), 0) AS days_open,
         CAST(CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS INTEGER) AS sla_days, m.cost
  FROM maintenance m LEFT JOIN rental_properties p ON p.property_id = m.property_id),
fm2 AS (SELECT *, CAST(COALESCE(is_open = 1 AND days_open > sla_days, FALSE) AS INTEGER) AS sla_breach FROM fm)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM rental_properties) AS n_props,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM rental_units) AS n_units,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM tenants) AS n_tenants,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM tenants WHERE status = 'Active') AS n_active_tenants,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM rent_roll) c) AS n_payments,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM maintenance) AS n_tickets,
       (SELECT CAST(ROUND(CAST((AVG(occupancy_rate)) AS DECIMAL(30,8)), 1) AS DOUBLE) FROM occupancy_monthly) AS avg_occ,
       (SELECT CAST(ROUND(CAST((AVG(market_rent)) AS DECIMAL(30,8)), 0) AS DOUBLE) FROM rental_units) AS avg_mkt_rent,
       (SELECT CAST(ROUND(CAST((SUM(monthly_rent)) AS DECIMAL(30,8)), 0) AS DOUBLE) FROM tenants WHERE status = 'Active') AS monthly_rev,
       (SELECT MAX(period_month) FROM rent_roll) AS last_month,
       (SELECT CAST(ROUND(CAST(((CAST((SUM(amount_paid)) AS DOUBLE) / NULLIF(CAST((SUM(amount_due)) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) FROM (SELECT DISTINCT * FROM rent_roll) c WHERE period_month = (SELECT MAX(period_month) FROM rent_roll)) AS coll_rate,
       (SELECT CAST(SUM(is_open) AS BIGINT) FROM fm2) AS open_tickets,
       (SELECT CAST(SUM(sla_breach) AS BIGINT) FROM fm2) AS sla_breaches
