-- Feed records delivered more than once.
SELECT feed_seq, any_value(batch_id) AS batch_id, CAST(count(*) AS BIGINT) AS deliveries
FROM card_txn_feed GROUP BY feed_seq HAVING count(*) > 1
