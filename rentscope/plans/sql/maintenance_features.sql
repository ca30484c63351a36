WITH fm AS (
  SELECT m.ticket_id, m.property_id, p.name, p.city, m.category, m.priority, m.status, m.open_date,
         CASE WHEN m.close_date IS NOT NULL THEN CAST(m.close_date - m.open_date AS INTEGER) END AS resolution_days,
         CASE WHEN m.status = 'Open' THEN 1 ELSE 0 END AS is_open,
         COALESCE(CAST(DATE '2025-07-01' - m.open_date AS INTEGER), 0) AS days_open,
         CAST(CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS INTEGER) AS sla_days, m.cost
  FROM maintenance m LEFT JOIN rental_properties p ON p.property_id = m.property_id),
fm2 AS (SELECT *, CAST(COALESCE(is_open = 1 AND days_open > sla_days, FALSE) AS INTEGER) AS sla_breach FROM fm)
SELECT ticket_id, property_id, name, city, category, priority, status, resolution_days, is_open, days_open, sla_days,
       sla_breach, CASE WHEN cost > -1 AND cost <= 0 THEN 'No Cost' WHEN cost > 0 AND cost <= 250 THEN 'Low' WHEN cost > 250 AND cost <= 1000 THEN 'Medium' WHEN cost > 1000 AND cost <= 9999 THEN 'High' END AS cost_tier
FROM fm2
