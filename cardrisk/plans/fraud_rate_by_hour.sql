-- Fraud counts, rates and mean amount per hour of day across dates.
WITH {scored_fact}
SELECT hour_of_day, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate,
       avg(transaction_amount) AS avg_amount
FROM fact GROUP BY hour_of_day
