-- Fraud counts and rates per amount risk tier.
WITH {scored_fact}
SELECT amount_risk_category, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate,
       sum(transaction_amount) AS total_amount
FROM fact GROUP BY amount_risk_category
