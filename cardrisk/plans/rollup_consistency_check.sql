-- Dates and counts where the stored hourly rows do not add up to the stored daily row.
WITH h AS (
    SELECT transaction_date,
           sum(transactions_count) AS transactions_count, sum(fraud_transactions_count) AS fraud_transactions_count,
           sum(outlier_transactions_count) AS outlier_transactions_count,
           sum(critical_amount_transactions_count) AS critical_amount_transactions_count,
           sum(priority_high_value_transactions_count) AS priority_high_value_transactions_count,
           sum(priority_off_peak_transactions_count) AS priority_off_peak_transactions_count,
           sum(priority_review_transactions_count) AS priority_review_transactions_count,
           sum(off_peak_transactions_count) AS off_peak_transactions_count
    FROM fraud_hourly GROUP BY transaction_date
), j AS (
    SELECT coalesce(d.transaction_date, h.transaction_date) AS transaction_date,
           d.transactions_count AS d1, h.transactions_count AS h1,
           d.fraud_transactions_count AS d2, h.fraud_transactions_count AS h2,
           d.outlier_transactions_count AS d3, h.outlier_transactions_count AS h3,
           d.critical_amount_transactions_count AS d4, h.critical_amount_transactions_count AS h4,
           d.priority_high_value_transactions_count AS d5, h.priority_high_value_transactions_count AS h5,
           d.priority_off_peak_transactions_count AS d6, h.priority_off_peak_transactions_count AS h6,
           d.priority_review_transactions_count AS d7, h.priority_review_transactions_count AS h7,
           d.off_peak_transactions_count AS d8, h.off_peak_transactions_count AS h8
    FROM fraud_daily d FULL OUTER JOIN h ON d.transaction_date = h.transaction_date
), l AS (
    SELECT transaction_date, 'transactions_count' AS metric, d1 AS dv, h1 AS hv FROM j
    UNION ALL SELECT transaction_date, 'fraud_transactions_count', d2, h2 FROM j
    UNION ALL SELECT transaction_date, 'outlier_transactions_count', d3, h3 FROM j
    UNION ALL SELECT transaction_date, 'critical_amount_transactions_count', d4, h4 FROM j
    UNION ALL SELECT transaction_date, 'priority_high_value_transactions_count', d5, h5 FROM j
    UNION ALL SELECT transaction_date, 'priority_off_peak_transactions_count', d6, h6 FROM j
    UNION ALL SELECT transaction_date, 'priority_review_transactions_count', d7, h7 FROM j
    UNION ALL SELECT transaction_date, 'off_peak_transactions_count', d8, h8 FROM j
)
SELECT transaction_date, metric, CAST(coalesce(dv, 0) AS BIGINT) AS daily_value, CAST(coalesce(hv, 0) AS BIGINT) AS hourly_sum
FROM l WHERE coalesce(dv, 0) <> coalesce(hv, 0)
