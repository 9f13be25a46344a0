-- Stored fact rows of the busiest day.
SELECT * FROM fraud_fact WHERE transaction_date = DATE '2013-09-07'
