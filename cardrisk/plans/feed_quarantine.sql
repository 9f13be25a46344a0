-- One row per distinct feed record and validation rule it breaks.
WITH r AS (SELECT DISTINCT feed_seq, batch_id, "Time", "Amount", "Class" FROM card_txn_feed)
SELECT feed_seq, batch_id, 'null_time' AS reason FROM r WHERE "Time" IS NULL
UNION ALL SELECT feed_seq, batch_id, 'null_amount' FROM r WHERE "Amount" IS NULL
UNION ALL SELECT feed_seq, batch_id, 'nan_amount' FROM r WHERE isnan("Amount")
UNION ALL SELECT feed_seq, batch_id, 'null_class' FROM r WHERE "Class" IS NULL
UNION ALL SELECT feed_seq, batch_id, 'bad_class' FROM r WHERE "Class" IS NOT NULL AND "Class" NOT IN (0, 1)
