WITH tickets AS (
    SELECT property_id, priority, strftime(open_date, '%Y-%m') AS opened_month, close_date IS NOT NULL AS closed,
           date_diff('day', open_date, coalesce(close_date, DATE '2025-07-01')) AS age,
           CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS most
    FROM maintenance
), counted AS (
    SELECT property_id, priority, opened_month, count(*) AS tickets,
           count(*) FILTER (WHERE closed AND age <= most) AS met,
           count(*) FILTER (WHERE age > most) AS missed,
           count(*) FILTER (WHERE NOT closed AND age <= most) AS pending
    FROM tickets GROUP BY ALL
)
SELECT *, CASE WHEN met + missed > 0
               THEN CAST(round(CAST(100.0::DOUBLE * met / (met + missed) AS DECIMAL(18, 8)), 1) AS DOUBLE) END AS compliance_pct
FROM counted
