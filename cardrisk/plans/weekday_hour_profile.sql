-- Transactions, frauds and review flags per weekday and hour.
WITH {scored_fact}
SELECT day_of_week, hour_of_day, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions,
       CAST(count(*) FILTER (WHERE is_priority_review) AS BIGINT) AS review_transactions
FROM fact GROUP BY day_of_week, hour_of_day
