-- without: transaction_id
-- Calendar columns and time-of-day bands per distinct transaction, without its key.
WITH {scored_fact}
SELECT transaction_timestamp, transaction_date, hour_of_day, day_of_week, hour_sin, hour_cos,
       is_evening_tx, is_late_night_tx, is_off_peak_tx
FROM fact
