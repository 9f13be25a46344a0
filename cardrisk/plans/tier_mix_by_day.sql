-- Transactions and frauds per date and risk tier.
WITH {scored_fact}
SELECT transaction_date, amount_risk_category, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions
FROM fact GROUP BY transaction_date, amount_risk_category
