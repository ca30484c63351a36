WITH p AS (
  SELECT property_id, strftime(CAST(timezone('UTC', event_time) AS DATE), '%Y-%m') AS receipt_month, method,
         posting_type, amount
  FROM (SELECT DISTINCT * FROM payment_postings) x),
s AS (
  SELECT property_id, receipt_month, method, COUNT(*) AS postings,
         COALESCE(SUM(CASE WHEN posting_type = 'payment' THEN amount END), 0.0) AS payments,
         COALESCE(SUM(CASE WHEN posting_type <> 'payment' THEN amount END), 0.0) AS reversals
  FROM p GROUP BY property_id, receipt_month, method)
SELECT property_id, receipt_month, method, CAST(postings AS BIGINT) AS postings,
       CAST(ROUND(CAST(payments AS DECIMAL(30,8)), 2) AS DOUBLE) AS payments,
       CAST(ROUND(CAST(reversals AS DECIMAL(30,8)), 2) AS DOUBLE) AS reversals,
       CAST(ROUND(CAST(payments + reversals AS DECIMAL(30,8)), 2) AS DOUBLE) AS net_receipts
FROM s
