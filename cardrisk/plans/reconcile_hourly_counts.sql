-- Date-hours whose stored hourly review count differs from a recount of the stored fact.
WITH recount AS (
    SELECT transaction_date, hour_of_day,
           CAST(count(*) FILTER (WHERE is_priority_review) AS BIGINT) AS priority_count_from_fact
    FROM fraud_fact GROUP BY transaction_date, hour_of_day
)
SELECT r.transaction_date, r.hour_of_day, r.priority_count_from_fact,
       CAST(s.priority_review_transactions_count AS BIGINT) AS priority_count_from_summary
FROM recount r FULL OUTER JOIN fraud_hourly s
  ON r.transaction_date = s.transaction_date AND r.hour_of_day = s.hour_of_day
WHERE coalesce(r.priority_count_from_fact, 0) <> coalesce(s.priority_review_transactions_count, 0)
