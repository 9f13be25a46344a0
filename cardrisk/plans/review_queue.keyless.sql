-- without: transaction_id
-- Transactions flagged for review, without their key.
WITH {scored_fact}
SELECT transaction_timestamp, transaction_date, hour_of_day, transaction_amount, amount_z_score,
       amount_risk_category, is_priority_high_value, is_priority_off_peak, is_fraud
FROM fact WHERE is_priority_review
