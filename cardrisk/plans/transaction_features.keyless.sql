-- without: transaction_id, time_since_prev_tx
-- One feature row per distinct transaction, without its key and gap.
WITH {scored_fact}
SELECT transaction_timestamp, time_seconds, transaction_date, hour_of_day, day_of_week, hour_sin, hour_cos,
       transaction_amount AS amount, amount_log, amount_z_score, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, is_fraud
FROM fact
