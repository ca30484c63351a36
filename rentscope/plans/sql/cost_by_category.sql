SELECT category, COALESCE(SUM(cost), 0.0) AS total_cost FROM maintenance GROUP BY category
