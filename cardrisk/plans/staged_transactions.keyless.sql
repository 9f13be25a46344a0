-- without: transaction_id
-- Every raw row staged, without its key.
SELECT CASE WHEN abs("Time") <= 9.2e12
            THEN TIMESTAMP '2013-09-01 00:00:00' + to_seconds(CAST(round("Time") AS BIGINT)) END AS transaction_timestamp,
       "Time" AS time_seconds, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28,
       CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS amount, "Class" AS is_fraud
FROM card_txn_raw
