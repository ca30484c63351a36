SELECT t.tenant_id, t.unit_id, t.status, t.lease_end,
       COUNT(c.payment_id) AS charges,
       CAST(ROUND(CAST(COALESCE(SUM(c.amount_due), 0) AS DECIMAL(30,8)), 2) AS DOUBLE) AS charged,
       CAST(ROUND(CAST(COALESCE(SUM(c.amount_paid), 0) AS DECIMAL(30,8)), 2) AS DOUBLE) AS paid,
       CAST(ROUND(CAST(COALESCE(SUM(c.amount_due) - SUM(c.amount_paid), 0) AS DECIMAL(30,8)), 2) AS DOUBLE) AS balance,
       COUNT(*) FILTER (WHERE c.amount_paid < c.amount_due) AS unpaid_charges,
       MIN(c.period_month) FILTER (WHERE c.amount_paid < c.amount_due) AS oldest_unpaid_month
FROM (SELECT ROW_NUMBER() OVER () AS place, * FROM tenants) t
LEFT JOIN (SELECT DISTINCT * FROM rent_roll) c ON c.tenant_id = t.tenant_id
GROUP BY t.place, t.tenant_id, t.unit_id, t.status, t.lease_end
