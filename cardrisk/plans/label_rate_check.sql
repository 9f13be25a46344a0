-- Mean fraud label over non-NULL labels and whether it lies strictly between 0 and 1%.
SELECT avg(CAST("Class" AS DOUBLE)) AS label_rate,
       coalesce(avg(CAST("Class" AS DOUBLE)) > 0 AND avg(CAST("Class" AS DOUBLE)) < 0.01, false) AS passed
FROM card_txn_raw
