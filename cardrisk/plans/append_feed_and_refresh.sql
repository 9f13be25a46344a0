-- Daily metrics after appending every valid feed record (each feed_seq once) to the raw rows.
WITH feed_records AS (
    SELECT DISTINCT ON (feed_seq) * FROM card_txn_feed
),
extended_raw AS (
    SELECT "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14,
           V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, "Amount", "Class"
    FROM card_txn_raw
    UNION ALL
    SELECT "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14,
           V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, "Amount", "Class"
    FROM feed_records
    WHERE "Time" IS NOT NULL AND "Amount" IS NOT NULL AND NOT isnan("Amount") AND "Class" IN (0, 1)
),
{scored_fact:extended_raw}
{summary:transaction_date:fact}
