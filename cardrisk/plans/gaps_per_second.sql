-- Per event second: distinct transactions, gap from the previous busy second, velocity-flagged rows.
WITH {scored_fact},
per_second AS (
    SELECT transaction_timestamp, CAST(count(*) AS BIGINT) AS transactions FROM fact GROUP BY transaction_timestamp
), gapped AS (
    SELECT transaction_timestamp, transactions,
           CASE WHEN transaction_timestamp IS NULL THEN 0 ELSE
           coalesce(CAST(epoch(transaction_timestamp) - epoch(lag(transaction_timestamp) OVER (
               PARTITION BY transaction_timestamp IS NULL ORDER BY transaction_timestamp)) AS BIGINT), 0) END AS gap_seconds
    FROM per_second
)
SELECT transaction_timestamp, transactions, gap_seconds,
       CAST(CASE WHEN gap_seconds <= 1 THEN transactions ELSE transactions - 1 END AS BIGINT) AS velocity_rows
FROM gapped
