WITH charges AS (SELECT DISTINCT * FROM rent_roll),
cash AS (
    SELECT payment_id, CAST(max(event_time) AS DATE) AS cash_date
    FROM payment_postings WHERE posting_type = 'payment' GROUP BY payment_id
), lags AS (
    SELECT property_id, period_month, cash_date, settled_date, date_diff('day', cash_date, settled_date) AS lag
    FROM charges LEFT JOIN cash USING (payment_id) LEFT JOIN charge_settlements USING (payment_id)
    WHERE cash_date IS NOT NULL OR settled_date IS NOT NULL
)
SELECT property_id, period_month, count(lag) AS settled,
       count(*) FILTER (WHERE settled_date IS NULL) AS waiting,
       count(*) FILTER (WHERE cash_date IS NULL) AS without_cash,
       count(*) FILTER (WHERE lag < 0) AS early,
       avg(lag) AS mean_lag_days, max(lag) AS max_lag_days
FROM lags GROUP BY property_id, period_month
