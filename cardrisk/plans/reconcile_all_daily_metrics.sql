-- Each count of the stored daily summary that differs from a recount of the stored fact.
WITH r AS (
    SELECT transaction_date,
           count(*) FILTER (WHERE TRUE) AS transactions_count,
           count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions_count,
           count(*) FILTER (WHERE is_amount_outlier_3sigma) AS outlier_transactions_count,
           count(*) FILTER (WHERE amount_risk_category = 'Critical') AS critical_amount_transactions_count,
           count(*) FILTER (WHERE is_priority_high_value) AS priority_high_value_transactions_count,
           count(*) FILTER (WHERE is_priority_off_peak) AS priority_off_peak_transactions_count,
           count(*) FILTER (WHERE is_priority_review) AS priority_review_transactions_count,
           count(*) FILTER (WHERE is_off_peak_tx) AS off_peak_transactions_count
    FROM fraud_fact WHERE transaction_date IS NOT NULL GROUP BY transaction_date
), d AS (
    SELECT * FROM fraud_daily WHERE transaction_date IS NOT NULL
), l AS (
    SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'transactions_count' AS metric, d.transactions_count AS sv, r.transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'fraud_transactions_count' AS metric, d.fraud_transactions_count AS sv, r.fraud_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'outlier_transactions_count' AS metric, d.outlier_transactions_count AS sv, r.outlier_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'critical_amount_transactions_count' AS metric, d.critical_amount_transactions_count AS sv, r.critical_amount_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'priority_high_value_transactions_count' AS metric, d.priority_high_value_transactions_count AS sv, r.priority_high_value_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'priority_off_peak_transactions_count' AS metric, d.priority_off_peak_transactions_count AS sv, r.priority_off_peak_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'priority_review_transactions_count' AS metric, d.priority_review_transactions_count AS sv, r.priority_review_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
    UNION ALL SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, 'off_peak_transactions_count' AS metric, d.off_peak_transactions_count AS sv, r.off_peak_transactions_count AS rv FROM d FULL OUTER JOIN r ON d.transaction_date = r.transaction_date
)
SELECT transaction_date, metric, CAST(coalesce(sv, 0) AS BIGINT) AS stored_value, CAST(coalesce(rv, 0) AS BIGINT) AS recounted_value
FROM l WHERE coalesce(sv, 0) <> coalesce(rv, 0)
