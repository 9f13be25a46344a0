-- Per arrival date and model input, the largest distance between the cumulative shares of loaded and arrived values.
WITH records AS (
    SELECT DISTINCT ON (feed_seq) CAST(arrived_at AS DATE) AS arrival_date, "Amount", COLUMNS('^V[0-9]+$') FROM card_txn_feed
), arrived AS (
    SELECT arrival_date, column_name, CASE WHEN isnan(stored) THEN NULL ELSE stored END AS v
    FROM records UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE arrival_date)))
), loaded AS (
    SELECT column_name, CASE WHEN isnan(stored) THEN NULL ELSE stored END AS v
    FROM (SELECT "Amount", COLUMNS('^V[0-9]+$') FROM card_txn_raw) UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
), days AS (
    SELECT arrival_date, column_name, count(*) AS records, count(*) - count(v) AS missing FROM arrived GROUP BY ALL
), points AS (
    SELECT arrival_date, column_name, v, 0 AS is_new, 1 AS is_old FROM loaded JOIN days USING (column_name) WHERE v IS NOT NULL
    UNION ALL
    SELECT arrival_date, column_name, v, 1, 0 FROM arrived WHERE v IS NOT NULL
), shares AS (
    SELECT arrival_date, column_name,
           sum(is_new) OVER upto / sum(is_new) OVER whole AS new_share, sum(is_old) OVER upto / sum(is_old) OVER whole AS old_share
    FROM points
    WINDOW upto AS (PARTITION BY arrival_date, column_name ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY arrival_date, column_name)
), distances AS (
    SELECT arrival_date, column_name, max(abs(new_share - old_share)) AS distance FROM shares GROUP BY ALL
), rates AS (
    SELECT column_name, 1 - count(v) / count(*) AS reference_missing_rate FROM loaded GROUP BY ALL
)
SELECT arrival_date, column_name, records, missing, reference_missing_rate, distance
FROM days LEFT JOIN rates USING (column_name) LEFT JOIN distances USING (arrival_date, column_name)
