-- Fraud rate per hour over all hours so far, with weights that halve every 24 hours.
WITH {scored_fact},
hours AS (
    SELECT transaction_date, hour_of_day, date_diff('hour', DATE '2013-09-01', transaction_date) + hour_of_day AS h,
           count(*) AS transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions
    FROM fact WHERE transaction_timestamp IS NOT NULL AND is_fraud IN (0, 1) GROUP BY ALL
)
SELECT a.transaction_date, a.hour_of_day, a.transactions, a.fraud_transactions,
       sum(b.fraud_transactions * pow(2.0, (b.h - a.h) / 24.0)) / sum(b.transactions * pow(2.0, (b.h - a.h) / 24.0))
           AS decayed_fraud_rate
FROM hours a JOIN hours b ON b.h <= a.h
GROUP BY ALL
