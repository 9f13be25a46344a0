-- without: transaction_id, time_since_prev_tx, velocity_flag
-- The stored fact's sound transactions, scored afresh from their source columns.
WITH stored AS (
    SELECT transaction_id, transaction_timestamp, is_fraud, CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount, CASE WHEN isnan(V1) THEN NULL ELSE V1 END AS V1, CASE WHEN isnan(V2) THEN NULL ELSE V2 END AS V2, CASE WHEN isnan(V3) THEN NULL ELSE V3 END AS V3, CASE WHEN isnan(V4) THEN NULL ELSE V4 END AS V4, CASE WHEN isnan(V5) THEN NULL ELSE V5 END AS V5, CASE WHEN isnan(V6) THEN NULL ELSE V6 END AS V6, CASE WHEN isnan(V7) THEN NULL ELSE V7 END AS V7, CASE WHEN isnan(V8) THEN NULL ELSE V8 END AS V8, CASE WHEN isnan(V9) THEN NULL ELSE V9 END AS V9, CASE WHEN isnan(V10) THEN NULL ELSE V10 END AS V10, CASE WHEN isnan(V11) THEN NULL ELSE V11 END AS V11, CASE WHEN isnan(V12) THEN NULL ELSE V12 END AS V12, CASE WHEN isnan(V13) THEN NULL ELSE V13 END AS V13, CASE WHEN isnan(V14) THEN NULL ELSE V14 END AS V14, CASE WHEN isnan(V15) THEN NULL ELSE V15 END AS V15, CASE WHEN isnan(V16) THEN NULL ELSE V16 END AS V16, CASE WHEN isnan(V17) THEN NULL ELSE V17 END AS V17, CASE WHEN isnan(V18) THEN NULL ELSE V18 END AS V18, CASE WHEN isnan(V19) THEN NULL ELSE V19 END AS V19, CASE WHEN isnan(V20) THEN NULL ELSE V20 END AS V20, CASE WHEN isnan(V21) THEN NULL ELSE V21 END AS V21, CASE WHEN isnan(V22) THEN NULL ELSE V22 END AS V22, CASE WHEN isnan(V23) THEN NULL ELSE V23 END AS V23, CASE WHEN isnan(V24) THEN NULL ELSE V24 END AS V24, CASE WHEN isnan(V25) THEN NULL ELSE V25 END AS V25, CASE WHEN isnan(V26) THEN NULL ELSE V26 END AS V26, CASE WHEN isnan(V27) THEN NULL ELSE V27 END AS V27, CASE WHEN isnan(V28) THEN NULL ELSE V28 END AS V28 FROM fraud_fact
), merged AS (
    SELECT transaction_id,
           max(transaction_timestamp) AS transaction_timestamp,
           max(transaction_amount) AS transaction_amount,
           max(V1) AS V1,
           max(V2) AS V2,
           max(V3) AS V3,
           max(V4) AS V4,
           max(V5) AS V5,
           max(V6) AS V6,
           max(V7) AS V7,
           max(V8) AS V8,
           max(V9) AS V9,
           max(V10) AS V10,
           max(V11) AS V11,
           max(V12) AS V12,
           max(V13) AS V13,
           max(V14) AS V14,
           max(V15) AS V15,
           max(V16) AS V16,
           max(V17) AS V17,
           max(V18) AS V18,
           max(V19) AS V19,
           max(V20) AS V20,
           max(V21) AS V21,
           max(V22) AS V22,
           max(V23) AS V23,
           max(V24) AS V24,
           max(V25) AS V25,
           max(V26) AS V26,
           max(V27) AS V27,
           max(V28) AS V28,
           max(is_fraud) AS is_fraud
    FROM stored GROUP BY transaction_id
    HAVING count(DISTINCT transaction_timestamp) <= 1
       AND count(DISTINCT transaction_amount) <= 1
       AND count(DISTINCT V1) <= 1
       AND count(DISTINCT V2) <= 1
       AND count(DISTINCT V3) <= 1
       AND count(DISTINCT V4) <= 1
       AND count(DISTINCT V5) <= 1
       AND count(DISTINCT V6) <= 1
       AND count(DISTINCT V7) <= 1
       AND count(DISTINCT V8) <= 1
       AND count(DISTINCT V9) <= 1
       AND count(DISTINCT V10) <= 1
       AND count(DISTINCT V11) <= 1
       AND count(DISTINCT V12) <= 1
       AND count(DISTINCT V13) <= 1
       AND count(DISTINCT V14) <= 1
       AND count(DISTINCT V15) <= 1
       AND count(DISTINCT V16) <= 1
       AND count(DISTINCT V17) <= 1
       AND count(DISTINCT V18) <= 1
       AND count(DISTINCT V19) <= 1
       AND count(DISTINCT V20) <= 1
       AND count(DISTINCT V21) <= 1
       AND count(DISTINCT V22) <= 1
       AND count(DISTINCT V23) <= 1
       AND count(DISTINCT V24) <= 1
       AND count(DISTINCT V25) <= 1
       AND count(DISTINCT V26) <= 1
       AND count(DISTINCT V27) <= 1
       AND count(DISTINCT V28) <= 1
       AND count(DISTINCT is_fraud) <= 1
       AND max(transaction_amount) IS NOT NULL AND max(is_fraud) IN (0, 1)
), sound AS (
    SELECT CAST(epoch(transaction_timestamp) - epoch(TIMESTAMP '2013-09-01 00:00:00') AS DOUBLE) AS "Time",
           V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, transaction_amount AS "Amount", is_fraud AS "Class"
    FROM merged
), {scored_fact:sound}
SELECT transaction_timestamp, transaction_date, hour_of_day, day_of_week, hour_sin, hour_cos,
       transaction_amount, amount_log, amount_z_score, is_amount_outlier_3sigma, amount_risk_category,
       is_priority_high_value, is_priority_off_peak, is_priority_review, is_evening_tx, is_late_night_tx,
       is_off_peak_tx, is_fraud, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28
FROM fact
