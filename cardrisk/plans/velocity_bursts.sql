-- Runs of busy seconds, each at most one second after the last, holding at least ten transactions.
WITH {scored_fact},
per_second AS (
    SELECT transaction_timestamp AS ts, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f,
           sum(transaction_amount) AS a
    FROM fact WHERE transaction_timestamp IS NOT NULL GROUP BY 1
), starts AS (
    SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (ORDER BY ts)) <= 1 THEN 0 ELSE 1 END AS is_start
    FROM per_second
), runs AS (
    SELECT *, sum(is_start) OVER (ORDER BY ts) AS run FROM starts
)
SELECT min(ts) AS burst_start, max(ts) AS burst_end, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(f) AS BIGINT) AS fraud_transactions, sum(a) AS total_amount
FROM runs GROUP BY run HAVING sum(n) >= 10
