SELECT property_id, CAST(timezone('UTC', event_time) AS DATE) AS receipt_date, CAST(COUNT(*) AS BIGINT) AS postings,
       COALESCE(SUM(CASE WHEN posting_type = 'payment' THEN amount END), 0.0) AS payments,
       COALESCE(SUM(CASE WHEN posting_type = 'reversal' THEN amount END), 0.0) AS reversals,
       COALESCE(SUM(CASE WHEN posting_type = 'payment' THEN amount END), 0.0)
         + COALESCE(SUM(CASE WHEN posting_type = 'reversal' THEN amount END), 0.0) AS net_receipts
FROM (SELECT DISTINCT * FROM payment_postings) x GROUP BY property_id, CAST(timezone('UTC', event_time) AS DATE)
