raw_clean AS (
    SELECT CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
           V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14,
           V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28,
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS "Amount",
           "Class"
    FROM {raw}
),
amount_stats AS (
    SELECT avg("Amount") AS m, stddev_samp("Amount") AS s FROM raw_clean
),
distinct_tx AS (
    SELECT DISTINCT * FROM raw_clean
),
timed AS (
    SELECT *,
           CASE WHEN abs("Time") <= 9.2e12
                THEN TIMESTAMP '2013-09-01 00:00:00' + to_seconds(CAST(round("Time") AS BIGINT)) END AS ts
    FROM distinct_tx
),
base AS (
    SELECT ts AS transaction_timestamp,
           "Time" AS time_seconds,
           CASE WHEN "Amount" > -1 THEN ln("Amount" + 1) END AS amount_log,
           sin(2 * acos(-1) * hour(ts) / 24) AS hour_sin,
           cos(2 * acos(-1) * hour(ts) / 24) AS hour_cos,
           V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14,
           V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28,
           CAST(ts AS DATE) AS transaction_date,
           CAST(hour(ts) AS BIGINT) AS hour_of_day,
           CAST(dayofweek(ts) + 1 AS BIGINT) AS day_of_week,
           "Amount" AS transaction_amount,
           ("Amount" - amount_stats.m) / NULLIF(amount_stats.s, 0) AS amount_z_score,
           "Class" AS is_fraud
    FROM timed, amount_stats
),
graded AS (
    SELECT *,
           coalesce(abs(amount_z_score) >= 3, false) AS is_amount_outlier_3sigma,
           CASE WHEN abs(amount_z_score) >= 3 THEN 'Critical'
                WHEN abs(amount_z_score) >= 2 THEN 'High'
                WHEN abs(amount_z_score) >= 1 THEN 'Medium'
                ELSE 'Normal' END AS amount_risk_category,
           percent_rank() OVER (PARTITION BY transaction_date
                                ORDER BY transaction_amount ASC NULLS FIRST) AS day_rank,
           coalesce(hour_of_day BETWEEN 18 AND 23, false) AS is_evening_tx,
           coalesce(hour_of_day BETWEEN 0 AND 5, false) AS is_late_night_tx,
           coalesce(hour_of_day BETWEEN 18 AND 23 OR hour_of_day BETWEEN 0 AND 5, false) AS is_off_peak_tx
    FROM base
),
fact AS (
    SELECT *,
           is_amount_outlier_3sigma AND day_rank >= 0.99 AS is_priority_high_value,
           is_amount_outlier_3sigma AND is_off_peak_tx AS is_priority_off_peak,
           (is_amount_outlier_3sigma AND day_rank >= 0.99) OR (is_amount_outlier_3sigma AND is_off_peak_tx)
               AS is_priority_review
    FROM graded
)
