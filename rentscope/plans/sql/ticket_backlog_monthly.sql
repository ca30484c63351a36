WITH months AS (SELECT CAST(m AS DATE) AS ms FROM generate_series((SELECT date_trunc('month', MIN(LEAST(open_date, close_date))) FROM maintenance), (SELECT date_trunc('month', MAX(GREATEST(open_date, close_date))) FROM maintenance), INTERVAL 1 MONTH) g(m)),
ends AS (SELECT ms, CAST(last_day(ms) AS DATE) AS me FROM months),
o AS (
  SELECT m.property_id, e.ms, CAST(e.me - m.open_date AS INTEGER) AS age
  FROM maintenance m JOIN ends e ON m.open_date <= e.me AND (m.close_date IS NULL OR m.close_date > e.me))
SELECT property_id, strftime(ms, '%Y-%m') AS period_month, CAST(COUNT(*) AS BIGINT) AS open_tickets,
       CAST(ROUND(CAST(AVG(age) AS DECIMAL(30,8)), 1) AS DOUBLE) AS mean_age_days
FROM o GROUP BY property_id, ms
