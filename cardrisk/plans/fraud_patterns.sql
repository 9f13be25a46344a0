-- Sets of up to three items (tier, hours, extreme components) with a higher fraud rate than their parts.
WITH {scored_fact},
labelled AS (
    SELECT row_number() OVER () AS id, * FROM fact WHERE is_fraud IN (0, 1)
),
components AS (
    SELECT id, name, value FROM labelled UNPIVOT (value FOR name IN (V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28))
    WHERE NOT isnan(value)
),
extremes AS (
    SELECT name, avg(value) AS m, stddev_samp(value) AS s FROM components GROUP BY name
),
items AS (
    SELECT id, 0 AS place, 'tier=' || amount_risk_category AS item FROM labelled
    UNION ALL
    SELECT id, 1, CASE WHEN is_evening_tx THEN 'hours=evening' WHEN is_late_night_tx THEN 'hours=late_night'
                       ELSE 'hours=daytime' END FROM labelled
    UNION ALL
    SELECT id, 1 + CAST(substr(name, 2) AS INT), name || CASE WHEN value < m THEN '=low' ELSE '=high' END
    FROM components JOIN extremes USING (name) WHERE value < m - 2 * s OR value > m + 2 * s
),
matches AS (
    SELECT id, [item] AS items FROM items
    UNION ALL
    SELECT a.id, [a.item, b.item] FROM items a JOIN items b ON a.id = b.id AND a.place < b.place
    UNION ALL
    SELECT a.id, [a.item, b.item, c.item]
    FROM items a JOIN items b ON a.id = b.id AND a.place < b.place JOIN items c ON a.id = c.id AND b.place < c.place
    UNION ALL
    SELECT id, [] FROM labelled
),
rates AS (
    SELECT items, count(*) AS transactions, CAST(sum(is_fraud) AS BIGINT) AS frauds, sum(is_fraud) / count(*) AS rate
    FROM matches JOIN labelled USING (id) GROUP BY items
),
overall AS (
    SELECT frauds AS all_frauds, rate AS overall_rate FROM rates WHERE len(items) = 0
),
simpler AS (
    SELECT a.items, max(b.rate) AS rate
    FROM (SELECT items, list_filter(items, lambda x: x <> item) AS fewer FROM (SELECT items, unnest(items) AS item FROM rates)) a
    JOIN rates b ON a.fewer = b.items GROUP BY a.items
)
SELECT array_to_string(r.items, ' & ') AS pattern, transactions, frauds AS fraud_transactions, r.rate AS fraud_rate,
       r.rate / overall_rate AS lift
FROM rates r JOIN simpler s ON r.items = s.items, overall
WHERE frauds > 0 AND 10 * frauds >= all_frauds AND r.rate > s.rate
