-- Dates whose stored daily review count differs from a recount of the stored fact.
WITH recount AS (
    SELECT transaction_date, CAST(count(*) FILTER (WHERE is_priority_review) AS BIGINT) AS priority_count_from_fact
    FROM fraud_fact GROUP BY transaction_date
)
SELECT r.transaction_date, r.priority_count_from_fact,
       CAST(s.priority_review_transactions_count AS BIGINT) AS priority_count_from_summary
FROM recount r FULL OUTER JOIN fraud_daily s ON r.transaction_date = s.transaction_date
WHERE coalesce(r.priority_count_from_fact, 0) <> coalesce(s.priority_review_transactions_count, 0)
