WITH p AS (SELECT DISTINCT posting_id, property_id, CAST(amount AS DECIMAL(18,4)) AS amount, date_trunc('month', event_time AT TIME ZONE 'UTC') AS m,
    date_trunc('month', ingest_time AT TIME ZONE 'UTC') AS i FROM payment_postings),
r AS (SELECT property_id, m, CAST(greatest(m, i) + INTERVAL 1 MONTH AS DATE) AS run_date, COUNT(*) AS n, SUM(amount) AS change FROM p GROUP BY ALL)
SELECT property_id, strftime(m, '%Y-%m') AS receipt_month, run_date, n AS new_postings, CAST(ROUND(change, 2) AS DOUBLE) AS change,
  CAST(ROUND(SUM(change) OVER (PARTITION BY property_id, m ORDER BY run_date), 2) AS DOUBLE) AS net_receipts,
  CAST(date_diff('month', CAST(m AS DATE), run_date) AS INT) AS months_after
FROM r
