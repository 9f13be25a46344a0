SELECT {keys},
       CAST(count(*) AS BIGINT) AS transactions_count,
       CAST(round(sum(CAST(transaction_amount AS DECIMAL(38, 9))), 2) AS DOUBLE) AS total_amount,
       -- Mean to cents, half away from zero, in exact integer arithmetic on
       -- amounts counted in units of 1e-9.
       CAST(sign(sum(CAST(round(transaction_amount * 1e9) AS HUGEINT)))
            * ((abs(sum(CAST(round(transaction_amount * 1e9) AS HUGEINT))) * 200
                + count(transaction_amount) * 1000000000)
               // (count(transaction_amount) * 2000000000)) AS DOUBLE) / 100 AS avg_transaction_amount,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions_count,
       coalesce(CAST(round(sum(CAST(transaction_amount AS DECIMAL(38, 9))) FILTER (WHERE is_fraud = 1), 2) AS DOUBLE), 0.0)
           AS fraud_amount,
       CAST((count(*) FILTER (WHERE is_fraud = 1) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS fraud_rate,
       CAST(count(*) FILTER (WHERE is_amount_outlier_3sigma) AS BIGINT) AS outlier_transactions_count,
       CAST(count(*) FILTER (WHERE amount_risk_category = 'Critical') AS BIGINT) AS critical_amount_transactions_count,
       CAST(count(*) FILTER (WHERE is_priority_high_value) AS BIGINT) AS priority_high_value_transactions_count,
       CAST(count(*) FILTER (WHERE is_priority_off_peak) AS BIGINT) AS priority_off_peak_transactions_count,
       CAST(count(*) FILTER (WHERE is_priority_review) AS BIGINT) AS priority_review_transactions_count,
       CAST((count(*) FILTER (WHERE is_priority_review) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
           AS priority_review_rate,
       CAST(count(*) FILTER (WHERE is_off_peak_tx) AS BIGINT) AS off_peak_transactions_count
FROM {source}
GROUP BY {keys}
