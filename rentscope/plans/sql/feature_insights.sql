WITH po0 AS (
  SELECT u.property_id, COUNT(*) AS n, COUNT(t.monthly_rent) AS occ, AVG(u.market_rent) AS mm, AVG(t.monthly_rent) AS ma,
         SUM(u.sqft) AS sq
  FROM rental_units u LEFT JOIN tenants t ON t.unit_id = u.unit_id AND t.status = 'Active'
  GROUP BY u.property_id),
po1 AS (SELECT *, CAST(ROUND(CAST(((CAST((occ) AS DOUBLE) / NULLIF(CAST((n) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS occupancy_rate FROM po0),
po AS (
  SELECT property_id, CAST(n AS BIGINT) AS total_units_counted, CAST(occ AS BIGINT) AS occupied_units,
         mm AS avg_market_rent, ma AS avg_actual_rent, CAST(sq AS BIGINT) AS total_sqft, occupancy_rate,
         CAST(ROUND(CAST((100.0 - occupancy_rate) AS DECIMAL(30,8)), 1) AS DOUBLE) AS vacancy_rate, CAST(ROUND(CAST(((CAST((mm - ma) AS DOUBLE) / NULLIF(CAST((mm) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS loss_to_lease_pct
  FROM po1), pr0 AS (
  SELECT property_id, SUM(amount_due) AS gross_potential_rent, SUM(amount_paid) AS collected_rent
  FROM (SELECT DISTINCT * FROM rent_roll) c WHERE period_month = (SELECT MAX(period_month) FROM rent_roll) GROUP BY property_id),
pr AS (
  SELECT property_id, gross_potential_rent, collected_rent,
         CAST(ROUND(CAST(((CAST((collected_rent) AS DOUBLE) / NULLIF(CAST((gross_potential_rent) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS collection_rate_pct,
         CAST(ROUND(CAST((gross_potential_rent - collected_rent) AS DECIMAL(30,8)), 0) AS DOUBLE) AS uncollected
  FROM pr0), pm AS (
  SELECT property_id, CAST(COUNT(*) AS BIGINT) AS total_tickets,
         CAST(COUNT(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
         COALESCE(SUM(cost), 0.0) AS total_maint_cost, CAST(COUNT(close_date) AS BIGINT) AS closed_tickets
  FROM maintenance GROUP BY property_id),
sc0 AS (
  SELECT p.property_id, p.name, p.city, p.total_units AS total_units_declared, po.total_units_counted, po.occupied_units,
         po.avg_market_rent, po.avg_actual_rent, po.occupancy_rate, po.vacancy_rate, po.loss_to_lease_pct,
         pr.collected_rent, pr.collection_rate_pct, pm.total_tickets, pm.open_tickets,
         CAST(ROUND(CAST((pr.collected_rent / NULLIF(CAST(po.occupied_units AS DOUBLE), 0)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS revenue_per_unit,
         CAST(ROUND(CAST((pr.collected_rent * 12) AS DECIMAL(30,8)), 0) AS DOUBLE) AS annual_revenue,
         CAST(ROUND(CAST((0.40 * po.occupancy_rate + 0.35 * pr.collection_rate_pct + 0.25 * (100.0 - po.vacancy_rate)) AS DECIMAL(30,8)), 1) AS DOUBLE) AS performance_score
  FROM rental_properties p LEFT JOIN po ON po.property_id = p.property_id
  LEFT JOIN pr ON pr.property_id = p.property_id LEFT JOIN pm ON pm.property_id = p.property_id),
sc AS (
  SELECT *, CASE WHEN performance_score > 0 AND performance_score <= 60 THEN 'D'
                 WHEN performance_score > 60 AND performance_score <= 70 THEN 'C'
                 WHEN performance_score > 70 AND performance_score <= 80 THEN 'B'
                 WHEN performance_score > 80 AND performance_score <= 90 THEN 'A'
                 WHEN performance_score > 90 AND performance_score <= 100 THEN 'A+' END AS performance_grade
  FROM sc0)
SELECT property_id, name, city, occupancy_rate, vacancy_rate, avg_market_rent, avg_actual_rent, loss_to_lease_pct,
       collection_rate_pct, revenue_per_unit, performance_score, performance_grade,
       CASE performance_grade WHEN 'A+' THEN 'green' WHEN 'A' THEN 'green' WHEN 'B' THEN 'amber' WHEN 'C' THEN 'red' END AS grade_band
FROM sc
