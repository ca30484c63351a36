WITH fm AS (
  SELECT m.ticket_id, m.property_id, p.name, p.city, m.category, m.priority, m.status, m.open_date,
         CASE WHEN m.close_date IS NOT NULL THEN CAST(m.close_date - m.open_date AS INTEGER) END AS resolution_days,
         CASE WHEN m.status = 'Open' THEN 1 ELSE 0 END AS is_open,
         COALESCE(CAST(DATE '2025-07-01' - m.open_date AS INTEGER), 0) AS days_open,
         CAST(CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS INTEGER) AS sla_days, m.cost
  FROM maintenance m LEFT JOIN rental_properties p ON p.property_id = m.property_id),
fm2 AS (SELECT *, CAST(COALESCE(is_open = 1 AND days_open > sla_days, FALSE) AS INTEGER) AS sla_breach FROM fm),
b AS (SELECT property_id, name, priority, COUNT(*) AS n FROM fm2 WHERE sla_breach = 1 GROUP BY property_id, name, priority)
SELECT property_id, name,
       CAST(COALESCE(SUM(CASE WHEN priority = 'Emergency' THEN n END), 0) AS BIGINT) AS emergency,
       CAST(COALESCE(SUM(CASE WHEN priority = 'High' THEN n END), 0) AS BIGINT) AS high,
       CAST(COALESCE(SUM(CASE WHEN priority = 'Medium' THEN n END), 0) AS BIGINT) AS medium,
       CAST(COALESCE(SUM(CASE WHEN priority = 'Low' THEN n END), 0) AS BIGINT) AS low
FROM b GROUP BY property_id, name
