-- Values outside the accepted tier and label sets in the stored fact.
SELECT 'amount_risk_category' AS column_name, amount_risk_category AS value, CAST(count(*) AS BIGINT) AS n
FROM fraud_fact WHERE amount_risk_category NOT IN ('Normal', 'Medium', 'High', 'Critical') GROUP BY 2
UNION ALL
SELECT 'is_fraud', CAST(is_fraud AS VARCHAR), CAST(count(*) AS BIGINT)
FROM fraud_fact WHERE is_fraud NOT IN (0, 1) GROUP BY 2
