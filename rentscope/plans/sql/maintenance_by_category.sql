WITH tk AS (
  SELECT m.*, CASE WHEN close_date IS NOT NULL THEN CAST(close_date - open_date AS INTEGER) END AS res FROM maintenance m)
SELECT category, CAST(COUNT(*) AS BIGINT) AS tickets, CAST(COUNT(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
       CAST(ROUND(CAST((AVG(res)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS avg_days_to_close, CAST(ROUND(CAST((SUM(cost)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS total_cost
FROM tk GROUP BY category
