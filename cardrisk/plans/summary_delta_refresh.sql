-- Hourly metrics of the stored fact after arrivals, with every transaction under its latest label.
WITH stored AS (
    SELECT *, (transaction_timestamp, transaction_amount + 0,
              [CASE WHEN isnan(v) THEN NULL ELSE v + 0 END FOR v IN [V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22,
                   V23, V24, V25, V26, V27, V28]])::VARCHAR AS record
    FROM fraud_fact
), arrived AS (
    SELECT TIMESTAMP '2013-09-01 00:00:00' + to_seconds(CAST(round("Time") AS BIGINT)) AS ts, "Amount" AS amount,
           "Class" AS label, arrived_at, feed_seq,
           (ts, "Amount" + 0,
              [CASE WHEN isnan(v) THEN NULL ELSE v + 0 END FOR v IN [V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22,
                   V23, V24, V25, V26, V27, V28]])::VARCHAR AS record
    FROM fact_arrivals
    WHERE "Time" IS NOT NULL AND NOT isnan("Time") AND "Amount" IS NOT NULL AND NOT isnan("Amount") AND "Class" IN (0, 1)
), latest AS (
    SELECT DISTINCT ON (record) * FROM arrived ORDER BY record, arrived_at DESC, feed_seq DESC
), added AS (
    SELECT *, CAST(ts AS DATE) AS transaction_date, CAST(hour(ts) AS BIGINT) AS hour_of_day,
           abs((amount - (SELECT avg(transaction_amount) FROM fraud_fact))
               / (SELECT nullif(stddev_samp(transaction_amount), 0) FROM fraud_fact)) AS z
    FROM latest WHERE record NOT IN (SELECT record FROM stored)
), together AS (
    SELECT transaction_date, hour_of_day, transaction_amount, coalesce(latest.label, is_fraud) AS is_fraud,
           is_amount_outlier_3sigma, amount_risk_category, is_off_peak_tx, is_priority_off_peak,
           is_priority_high_value AS stored_high, is_priority_review AS stored_review
    FROM stored LEFT JOIN latest USING (record)
    UNION ALL
    SELECT transaction_date, hour_of_day, amount, label, coalesce(z >= 3, false),
           CASE WHEN z >= 3 THEN 'Critical' WHEN z >= 2 THEN 'High' WHEN z >= 1 THEN 'Medium' ELSE 'Normal' END,
           hour_of_day >= 18 OR hour_of_day <= 5, coalesce(z >= 3, false) AND (hour_of_day >= 18 OR hour_of_day <= 5), NULL, NULL
    FROM added
), ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY transaction_date ORDER BY transaction_amount NULLS FIRST) AS day_rank,
           transaction_date IN (SELECT transaction_date FROM added) AS gains
    FROM together
), changed AS (
    SELECT * EXCLUDE (stored_high, stored_review),
           CASE WHEN gains THEN coalesce(is_amount_outlier_3sigma, false) AND day_rank >= 0.99 ELSE stored_high END
               AS is_priority_high_value,
           CASE WHEN gains THEN coalesce(is_amount_outlier_3sigma, false) AND day_rank >= 0.99 OR coalesce(is_priority_off_peak, false)
                ELSE stored_review END AS is_priority_review
    FROM ranked
)
{summary:transaction_date, hour_of_day:changed}
