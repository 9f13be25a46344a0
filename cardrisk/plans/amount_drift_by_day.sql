-- Per date: amount count, mean and deviation against the global statistics (all rows, repeats included).
WITH s AS (
    SELECT CASE WHEN abs("Time") <= 9.2e12
                THEN CAST(TIMESTAMP '2013-09-01 00:00:00' + to_seconds(CAST(round("Time") AS BIGINT)) AS DATE) END
               AS transaction_date,
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS amount
    FROM card_txn_raw
), g AS (SELECT avg(amount) AS global_mean, stddev_samp(amount) AS global_stddev FROM s)
SELECT transaction_date, CAST(count(amount) AS BIGINT) AS amount_rows, avg(amount) AS day_mean,
       stddev_samp(amount) AS day_stddev, any_value(global_mean) AS global_mean, any_value(global_stddev) AS global_stddev,
       (avg(amount) - any_value(global_mean)) / NULLIF(any_value(global_stddev), 0) AS mean_shift_sigma
FROM s, g GROUP BY transaction_date
