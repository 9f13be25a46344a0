-- Profile of every raw column; NaN counts as NULL and the quartiles are exact.
WITH numbers AS (
    SELECT COLUMNS(*)::DOUBLE FROM card_txn_raw
), long AS (
    FROM numbers UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
), clean AS (
    SELECT column_name, CASE WHEN isnan(stored) THEN NULL ELSE stored END AS v FROM long
)
SELECT column_name, count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, quantile_disc(v, 0.25) AS p25,
       quantile_disc(v, 0.5) AS median, quantile_disc(v, 0.75) AS p75, max(v) AS max_value
FROM clean GROUP BY column_name
