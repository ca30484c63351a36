WITH c AS (SELECT DISTINCT payment_id, property_id, CAST(period_month || '-01' AS DATE) AS m, CAST(amount_due AS DECIMAL(18,4)) AS due FROM rent_roll),
p AS (SELECT payment_id, SUM(amount) AS received, MAX(ingest_time) AS last_arrival
  FROM (SELECT DISTINCT posting_id, payment_id, CAST(amount AS DECIMAL(18,4)) AS amount, ingest_time FROM payment_postings) GROUP BY payment_id),
r AS (SELECT c.*, p.received, p.last_arrival FROM c LEFT JOIN p USING (payment_id)),
g AS (SELECT 'month' AS grain, strftime(m, '%Y-%m') AS period, * FROM r
  UNION ALL SELECT 'quarter', 'Q' || quarter(m) || ' ' || year(m), * FROM r
  UNION ALL SELECT 'year', CAST(year(m) AS VARCHAR), * FROM r)
SELECT grain, period, property_id, COUNT(*) AS charges, CAST(ROUND(SUM(due), 2) AS DOUBLE) AS due,
  CAST(ROUND(COALESCE(SUM(received), 0), 2) AS DOUBLE) AS received,
  ROUND(CAST(COALESCE(SUM(received), 0) AS DOUBLE) / NULLIF(CAST(SUM(due) AS DOUBLE), 0) * 100, 1) AS collection_rate, MAX(last_arrival) AS last_arrival
FROM g GROUP BY GROUPING SETS ((grain, period, property_id), (grain, period))
