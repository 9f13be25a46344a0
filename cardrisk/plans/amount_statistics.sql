-- Global amount statistics over every raw row, repeats included; NaN counts as NULL.
WITH a AS (SELECT CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS amount FROM card_txn_raw)
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(amount) AS BIGINT) AS amount_count,
       avg(amount) AS amount_mean, stddev_samp(amount) AS amount_stddev,
       min(amount) AS amount_min, max(amount) AS amount_max,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amount_count,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amount_count
FROM a
