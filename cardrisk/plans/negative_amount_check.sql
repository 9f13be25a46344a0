-- Stored fact rows with a negative amount.
SELECT transaction_id, transaction_date, transaction_amount FROM fraud_fact WHERE transaction_amount < 0
