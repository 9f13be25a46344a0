-- without: transaction_id, time_since_prev_tx, velocity_flag
-- The scored fact without its key and the tie-dependent gap columns.
WITH {scored_fact}
SELECT transaction_timestamp, transaction_date, hour_of_day, day_of_week, hour_sin, hour_cos,
       transaction_amount, amount_log, amount_z_score, is_amount_outlier_3sigma, amount_risk_category,
       is_priority_high_value, is_priority_off_peak, is_priority_review, is_evening_tx, is_late_night_tx,
       is_off_peak_tx, is_fraud, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28
FROM fact
