-- without: transaction_id
-- Loaded transactions whose tier or priority flags change when the feed's valid records are scored with them.
WITH combined AS (
    SELECT * FROM card_txn_raw
    UNION ALL BY NAME
    SELECT * EXCLUDE (feed_seq, batch_id, arrived_at) FROM (SELECT DISTINCT ON (feed_seq) * FROM card_txn_feed)
    WHERE "Time" IS NOT NULL AND "Amount" IS NOT NULL AND NOT isnan("Amount") AND "Class" IN (0, 1)
), before AS (
    WITH {scored_fact} SELECT *, (time_seconds + 0, transaction_amount + 0, is_fraud, [v + 0 FOR v IN [V1, V2, V3, V4, V5, V6, V7, V8, V9, V10,
        V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28]])::VARCHAR AS record FROM fact
), after AS (
    WITH {scored_fact:combined} SELECT *, (time_seconds + 0, transaction_amount + 0, is_fraud, [v + 0 FOR v IN [V1, V2, V3, V4, V5, V6, V7, V8, V9, V10,
        V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28]])::VARCHAR AS record FROM fact
)
SELECT b.transaction_timestamp, b.transaction_amount, b.is_fraud, b.amount_z_score, a.amount_z_score,
       b.amount_risk_category, a.amount_risk_category, b.is_priority_high_value, a.is_priority_high_value,
       b.is_priority_off_peak, a.is_priority_off_peak, b.is_priority_review, a.is_priority_review
FROM before b JOIN after a USING (record)
WHERE b.amount_risk_category <> a.amount_risk_category OR b.is_priority_high_value <> a.is_priority_high_value
   OR b.is_priority_off_peak <> a.is_priority_off_peak
