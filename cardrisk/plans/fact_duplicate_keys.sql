-- Transaction keys stored more than once in the fact.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS n FROM fraud_fact
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
