-- Daily fraud as loaded and under each transaction's latest label.
WITH records AS (
    SELECT "Time", "Amount", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, "Class" AS loaded, NULL AS sent, NULL AS place FROM card_txn_raw
    UNION ALL
    SELECT "Time", "Amount", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, NULL, "Class", row_number() OVER (ORDER BY arrived_at, feed_seq)
    FROM card_txn_feed
    WHERE "Time" IS NOT NULL AND "Amount" IS NOT NULL AND NOT isnan("Amount") AND "Class" IN (0, 1)
), clean AS (
    SELECT CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t,
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS amount,
           CASE WHEN isnan(V1) THEN NULL ELSE V1 END AS V1, CASE WHEN isnan(V2) THEN NULL ELSE V2 END AS V2, CASE WHEN isnan(V3) THEN NULL ELSE V3 END AS V3, CASE WHEN isnan(V4) THEN NULL ELSE V4 END AS V4, CASE WHEN isnan(V5) THEN NULL ELSE V5 END AS V5, CASE WHEN isnan(V6) THEN NULL ELSE V6 END AS V6, CASE WHEN isnan(V7) THEN NULL ELSE V7 END AS V7, CASE WHEN isnan(V8) THEN NULL ELSE V8 END AS V8, CASE WHEN isnan(V9) THEN NULL ELSE V9 END AS V9, CASE WHEN isnan(V10) THEN NULL ELSE V10 END AS V10, CASE WHEN isnan(V11) THEN NULL ELSE V11 END AS V11, CASE WHEN isnan(V12) THEN NULL ELSE V12 END AS V12, CASE WHEN isnan(V13) THEN NULL ELSE V13 END AS V13, CASE WHEN isnan(V14) THEN NULL ELSE V14 END AS V14, CASE WHEN isnan(V15) THEN NULL ELSE V15 END AS V15, CASE WHEN isnan(V16) THEN NULL ELSE V16 END AS V16, CASE WHEN isnan(V17) THEN NULL ELSE V17 END AS V17, CASE WHEN isnan(V18) THEN NULL ELSE V18 END AS V18, CASE WHEN isnan(V19) THEN NULL ELSE V19 END AS V19, CASE WHEN isnan(V20) THEN NULL ELSE V20 END AS V20, CASE WHEN isnan(V21) THEN NULL ELSE V21 END AS V21, CASE WHEN isnan(V22) THEN NULL ELSE V22 END AS V22, CASE WHEN isnan(V23) THEN NULL ELSE V23 END AS V23, CASE WHEN isnan(V24) THEN NULL ELSE V24 END AS V24, CASE WHEN isnan(V25) THEN NULL ELSE V25 END AS V25, CASE WHEN isnan(V26) THEN NULL ELSE V26 END AS V26, CASE WHEN isnan(V27) THEN NULL ELSE V27 END AS V27, CASE WHEN isnan(V28) THEN NULL ELSE V28 END AS V28, loaded, sent, place
    FROM records
), transactions AS (
    SELECT t, amount, max(loaded) AS loaded, coalesce(arg_max(sent, place), max(loaded)) AS label
    FROM clean GROUP BY t, amount, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28
)
SELECT CAST(TIMESTAMP '2013-09-01 00:00:00' + to_seconds(CAST(round(t) AS BIGINT)) AS DATE) AS transaction_date,
       count(*) AS transactions,
       count(*) FILTER (loaded = 1) AS loaded_fraud,
       count(*) FILTER (loaded = 0 AND label = 1) AS turned_fraud,
       count(*) FILTER (loaded = 1 AND label <> 1) AS cleared_fraud,
       count(*) FILTER (label = 1 AND (loaded IS NULL OR loaded NOT IN (0, 1))) AS new_fraud,
       count(*) FILTER (label = 1) AS current_fraud,
       coalesce(CAST(round(sum(CAST(amount AS DECIMAL(38, 9))) FILTER (label = 1), 2) AS DOUBLE), 0) AS current_fraud_amount
FROM transactions GROUP BY 1
