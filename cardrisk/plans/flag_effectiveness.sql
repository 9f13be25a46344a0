-- Flagged rows, flagged frauds, precision and recall of each scoring flag.
WITH {scored_fact},
longf AS (
    SELECT 'is_amount_outlier_3sigma' AS flag, is_amount_outlier_3sigma AS v, is_fraud FROM fact
    UNION ALL SELECT 'is_priority_high_value', is_priority_high_value, is_fraud FROM fact
    UNION ALL SELECT 'is_priority_off_peak', is_priority_off_peak, is_fraud FROM fact
    UNION ALL SELECT 'is_priority_review', is_priority_review, is_fraud FROM fact
    UNION ALL SELECT 'is_evening_tx', is_evening_tx, is_fraud FROM fact
    UNION ALL SELECT 'is_late_night_tx', is_late_night_tx, is_fraud FROM fact
    UNION ALL SELECT 'is_off_peak_tx', is_off_peak_tx, is_fraud FROM fact
), agg AS (
    SELECT flag, count(*) FILTER (WHERE v) AS flagged, count(*) FILTER (WHERE v AND is_fraud = 1) AS flagged_fraud,
           count(*) FILTER (WHERE is_fraud = 1) AS fraud_total
    FROM longf GROUP BY flag
)
SELECT flag, CAST(flagged AS BIGINT) AS flagged, CAST(flagged_fraud AS BIGINT) AS flagged_fraud,
       CAST(fraud_total AS BIGINT) AS fraud_total,
       CASE WHEN flagged > 0 THEN CAST(flagged_fraud AS DOUBLE) / flagged END AS precision,
       CASE WHEN fraud_total > 0 THEN CAST(flagged_fraud AS DOUBLE) / fraud_total END AS recall
FROM agg
