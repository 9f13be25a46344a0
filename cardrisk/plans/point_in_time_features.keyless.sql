-- without: transaction_id
-- Amount and velocity features from transactions of earlier seconds only.
WITH {scored_fact},
rows_in_time AS (
    SELECT transaction_timestamp AS ts, transaction_amount AS amount, epoch(transaction_timestamp) AS s FROM fact
)
SELECT ts AS transaction_timestamp, amount,
       CASE WHEN s IS NOT NULL THEN count(*) OVER past END AS prior_transactions,
       CASE WHEN s IS NOT NULL THEN avg(amount) OVER past END AS prior_amount_mean,
       CASE WHEN s IS NOT NULL THEN stddev_samp(amount) OVER past END AS prior_amount_stddev,
       CASE WHEN s IS NOT NULL AND min(amount) OVER past < max(amount) OVER past
            THEN (amount - avg(amount) OVER past) / stddev_samp(amount) OVER past END AS prior_z_score,
       CASE WHEN s IS NOT NULL THEN count(*) OVER last_minute END AS transactions_last_minute,
       CASE WHEN s IS NOT NULL THEN count(*) OVER last_hour END AS transactions_last_hour,
       CASE WHEN s IS NOT NULL THEN
           coalesce(CAST(round(sum(CAST(amount AS DECIMAL(30, 9))) OVER last_hour, 2) AS DOUBLE), 0) END AS amount_last_hour
FROM rows_in_time
WINDOW past AS (PARTITION BY s IS NULL ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 0.5 PRECEDING),
       last_minute AS (PARTITION BY s IS NULL ORDER BY s RANGE BETWEEN 60 PRECEDING AND 0.5 PRECEDING),
       last_hour AS (PARTITION BY s IS NULL ORDER BY s RANGE BETWEEN 3600 PRECEDING AND 0.5 PRECEDING)
