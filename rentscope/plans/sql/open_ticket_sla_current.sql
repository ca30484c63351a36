WITH cur AS (
  SELECT ticket_id, unit_id, property_id, category, priority, open_date, close_date, cost, status FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ticket_id ORDER BY update_time DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM ticket_updates) u) z WHERE rn = 1),
state AS (
  SELECT * FROM cur
  UNION ALL
  SELECT ticket_id, unit_id, property_id, category, priority, open_date, close_date, cost, status FROM maintenance m
  WHERE m.ticket_id NOT IN (SELECT ticket_id FROM cur)),
o AS (SELECT ticket_id, property_id, priority, open_date, CAST(DATE '2025-07-01' - open_date AS INTEGER) AS days_open,
             CAST(CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS INTEGER) AS sla_days FROM state WHERE status = 'Open')
SELECT * FROM o WHERE days_open > sla_days
