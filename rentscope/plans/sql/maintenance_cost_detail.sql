WITH tk AS (
  SELECT m.*, CASE WHEN close_date IS NOT NULL THEN CAST(close_date - open_date AS INTEGER) END AS res FROM maintenance m),
md AS (
  SELECT tk.property_id, p.name AS property, p.city, category, priority, CAST(COUNT(*) AS BIGINT) AS total_tickets,
         CAST(COUNT(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
         CAST(ROUND(CAST((AVG(res)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS avg_resolution_days, CAST(ROUND(CAST((SUM(cost)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS total_cost,
         CAST(ROUND(CAST((AVG(cost)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS avg_cost_per_ticket
  FROM tk JOIN rental_properties p ON p.property_id = tk.property_id
  GROUP BY tk.property_id, p.name, p.city, category, priority)
SELECT * FROM md
