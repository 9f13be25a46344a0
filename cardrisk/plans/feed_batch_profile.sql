-- Per delivery batch: deliveries, records, invalid, fraud and late records, arrival span.
WITH rec AS (
    SELECT batch_id, feed_seq, count(*) AS deliveries, any_value("Time") AS t, any_value("Amount") AS a,
           any_value("Class") AS c, min(arrived_at) AS arrived_at
    FROM card_txn_feed GROUP BY batch_id, feed_seq
), flagged AS (
    SELECT *,
           (t IS NULL OR a IS NULL OR isnan(a) OR c IS NULL OR c NOT IN (0, 1)) AS invalid,
           CASE WHEN abs(t) <= 9.2e12 THEN
                epoch_us(arrived_at) / 1e6
                - epoch_us(TIMESTAMP '2013-09-01 00:00:00' + to_seconds(CAST(round(t) AS BIGINT))) / 1e6
           END AS lateness
    FROM rec
)
SELECT batch_id, CAST(sum(deliveries) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid_records,
       CAST(count(*) FILTER (WHERE NOT invalid AND c = 1) AS BIGINT) AS fraud_records,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       CAST(count(*) FILTER (WHERE lateness > 3600) AS BIGINT) AS late_records,
       max(lateness) AS max_lateness_seconds
FROM flagged GROUP BY batch_id
