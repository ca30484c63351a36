WITH u AS (SELECT * FROM ticket_updates QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY update_time DESC, update_id DESC) = 1),
s AS (SELECT ticket_id, property_id, priority, open_date, close_date FROM maintenance WHERE ticket_id NOT IN (SELECT ticket_id FROM u)
  UNION ALL SELECT ticket_id, property_id, priority, open_date, close_date FROM u),
a AS (SELECT *, CAST(open_date + 1 + CASE priority WHEN 'Emergency' THEN 1 WHEN 'High' THEN 3 WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 END AS DATE) AS alert_date FROM s)
SELECT ticket_id, property_id, priority, open_date, alert_date, close_date FROM a
WHERE alert_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND (close_date IS NULL OR close_date >= alert_date)
