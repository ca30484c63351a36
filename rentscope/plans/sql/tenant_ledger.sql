WITH m AS (
  SELECT tenant_id, period_month, COUNT(*) AS charges, SUM(amount_due) AS charged, SUM(amount_paid) AS paid
  FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY tenant_id, period_month)
SELECT tenant_id, period_month, CAST(charges AS BIGINT) AS charges,
       CAST(ROUND(CAST(charged AS DECIMAL(30,8)), 2) AS DOUBLE) AS charged,
       CAST(ROUND(CAST(paid AS DECIMAL(30,8)), 2) AS DOUBLE) AS paid,
       CAST(ROUND(CAST(charged - paid AS DECIMAL(30,8)), 2) AS DOUBLE) AS balance,
       CAST(ROUND(CAST((SELECT SUM(m2.charged - m2.paid) FROM m m2
                        WHERE m2.tenant_id = m.tenant_id AND m2.period_month <= m.period_month) AS DECIMAL(30,8)), 2) AS DOUBLE)
         AS running_balance
FROM m
