-- Per day: the least amount whose percent rank reaches 0.99 and the rows at or above it.
WITH {scored_fact}
SELECT transaction_date, CAST(count(*) AS BIGINT) AS day_rows,
       min(transaction_amount) FILTER (WHERE day_rank >= 0.99 AND transaction_amount IS NOT NULL) AS cutoff_amount,
       CAST(count(*) FILTER (WHERE day_rank >= 0.99 AND transaction_amount IS NOT NULL) AS BIGINT) AS rows_at_cutoff
FROM fact GROUP BY transaction_date
