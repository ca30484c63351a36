WITH p AS (
  SELECT DISTINCT posting_id, payment_id, property_id, posting_type, amount, event_time FROM payment_postings),
c AS (SELECT DISTINCT payment_id, amount_due FROM rent_roll),
k AS (
  SELECT p.*, c.payment_id IS NOT NULL AS known,
         CAST(ROUND(CAST(c.amount_due - COALESCE(SUM(p.amount) OVER (
             PARTITION BY p.payment_id ORDER BY p.event_time ASC NULLS FIRST, p.posting_id ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS DECIMAL(30,8)), 2) AS DOUBLE) AS open_amount
  FROM p LEFT JOIN c ON p.payment_id = c.payment_id),
r AS (
  SELECT property_id, CAST(timezone('UTC', event_time) AS DATE) AS receipt_date,
         CASE WHEN NOT known THEN 'unknown_charge'
              WHEN open_amount <= 0 THEN 'settled'
              WHEN amount > open_amount THEN 'excess' END AS reason,
         CASE WHEN NOT known OR open_amount <= 0 THEN amount
              WHEN amount > open_amount THEN CAST(ROUND(CAST(amount - open_amount AS DECIMAL(30,8)), 2) AS DOUBLE)
         END AS unapplied
  FROM k WHERE posting_type = 'payment' AND amount > 0)
SELECT property_id, receipt_date, reason, CAST(COUNT(*) AS BIGINT) AS postings,
       CAST(ROUND(CAST(SUM(unapplied) AS DECIMAL(30,8)), 2) AS DOUBLE) AS unapplied_amount
FROM r WHERE reason IS NOT NULL
GROUP BY property_id, receipt_date, reason
