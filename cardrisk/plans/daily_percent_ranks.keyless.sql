-- without: transaction_id
-- Percent rank of each distinct transaction's amount within its day, without its key.
WITH {scored_fact}
SELECT transaction_date, transaction_amount AS amount,
       CAST(count(*) OVER (PARTITION BY transaction_date) AS BIGINT) AS day_rows, day_rank
FROM fact
