WITH charges AS (SELECT DISTINCT * FROM rent_roll),
postings AS (SELECT DISTINCT posting_id, payment_id, amount, CAST(event_time AS DATE) AS day FROM payment_postings),
balances AS (
    SELECT property_id, period_month, payment_id,
           amount_due - coalesce(sum(amount) FILTER (WHERE day <= CAST(period_month || '-05' AS DATE)), 0) AS grace,
           amount_due - coalesce(sum(amount), 0) AS final
    FROM charges LEFT JOIN postings USING (payment_id)
    GROUP BY property_id, period_month, payment_id, amount_due
), rounded AS (
    SELECT property_id, period_month, CAST(round(CAST(grace AS DECIMAL(18, 8)), 2) AS DOUBLE) AS grace,
           CAST(round(CAST(final AS DECIMAL(18, 8)), 2) AS DOUBLE) AS final
    FROM balances
)
SELECT property_id, period_month, count(*) AS charges, count(*) FILTER (WHERE grace > 0) AS open_charges,
       coalesce(sum(grace) FILTER (WHERE grace > 0), 0) AS exposure,
       count(*) FILTER (WHERE grace > 0 AND final > 0) AS still_open,
       coalesce(sum(final) FILTER (WHERE grace > 0 AND final > 0), 0) AS still_owed
FROM rounded GROUP BY property_id, period_month
