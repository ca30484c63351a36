WITH versions AS (
    SELECT ticket_id, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from, priority, status, close_date, cost
    FROM maintenance
    UNION ALL
    SELECT ticket_id, update_id, CAST(update_time AS TIMESTAMP), priority, status, close_date, cost
    FROM (SELECT DISTINCT * FROM ticket_updates)
)
SELECT ticket_id, row_number() OVER held AS version, update_id, valid_from, lead(valid_from) OVER held AS valid_to,
       lead(1) OVER held IS NULL AS is_current, priority, status, close_date, cost
FROM versions
WINDOW held AS (PARTITION BY ticket_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST)
