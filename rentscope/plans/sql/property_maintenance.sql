WITH pm AS (
  SELECT property_id, CAST(COUNT(*) AS BIGINT) AS total_tickets,
         CAST(COUNT(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
         COALESCE(SUM(cost), 0.0) AS total_maint_cost, CAST(COUNT(close_date) AS BIGINT) AS closed_tickets
  FROM maintenance GROUP BY property_id)
SELECT * FROM pm
