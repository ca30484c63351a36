WITH pb0 AS (
  SELECT tenant_id, COUNT(*) AS total_charges,
         COUNT(*) FILTER (WHERE status = 'Paid') AS paid_count,
         COUNT(*) FILTER (WHERE status = 'Partial') AS partial_count,
         COUNT(*) FILTER (WHERE status = 'Delinquent') AS delinquent_count,
         SUM(amount_due) AS total_due, SUM(amount_paid) AS total_paid
  FROM (SELECT DISTINCT * FROM rent_roll) c GROUP BY tenant_id),
pb1 AS (SELECT *, CAST(ROUND(CAST(((CAST((paid_count) AS DOUBLE) / NULLIF(CAST((total_charges) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS payment_reliability FROM pb0),
pb2 AS (SELECT *, CAST(ROUND(CAST((LEAST(100.0, GREATEST(0.0, 30 * delinquent_count + 10 * partial_count + 0.6 * (100.0 - payment_reliability)))) AS DECIMAL(30,8)), 1) AS DOUBLE) AS delinquency_risk_score FROM pb1),
pb AS (
  SELECT CAST(tenant_id AS BIGINT) AS tenant_id, CAST(total_charges AS BIGINT) AS total_charges,
         CAST(paid_count AS BIGINT) AS paid_count, CAST(partial_count AS BIGINT) AS partial_count,
         CAST(delinquent_count AS BIGINT) AS delinquent_count, total_due, total_paid,
         CAST(ROUND(CAST(((CAST((total_paid) AS DOUBLE) / NULLIF(CAST((total_due) AS DOUBLE), 0) * 100)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS collection_rate, payment_reliability, delinquency_risk_score,
         CASE WHEN delinquency_risk_score > -1 AND delinquency_risk_score <= 10 THEN 'Low Risk'
              WHEN delinquency_risk_score > 10 AND delinquency_risk_score <= 30 THEN 'Medium Risk'
              WHEN delinquency_risk_score > 30 AND delinquency_risk_score <= 60 THEN 'High Risk'
              WHEN delinquency_risk_score > 60 AND delinquency_risk_score <= 100 THEN 'Critical' END AS risk_tier
  FROM pb2)
SELECT * FROM pb
