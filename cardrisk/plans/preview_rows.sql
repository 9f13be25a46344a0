-- The first five raw rows by Time, Amount, Class, V1..V28 (ascending, NULLs first).
SELECT * FROM card_txn_raw
ORDER BY "Time" NULLS FIRST, "Amount" NULLS FIRST, "Class" NULLS FIRST,
         V1 NULLS FIRST, V2 NULLS FIRST, V3 NULLS FIRST, V4 NULLS FIRST, V5 NULLS FIRST, V6 NULLS FIRST,
         V7 NULLS FIRST, V8 NULLS FIRST, V9 NULLS FIRST, V10 NULLS FIRST, V11 NULLS FIRST, V12 NULLS FIRST,
         V13 NULLS FIRST, V14 NULLS FIRST, V15 NULLS FIRST, V16 NULLS FIRST, V17 NULLS FIRST, V18 NULLS FIRST,
         V19 NULLS FIRST, V20 NULLS FIRST, V21 NULLS FIRST, V22 NULLS FIRST, V23 NULLS FIRST, V24 NULLS FIRST,
         V25 NULLS FIRST, V26 NULLS FIRST, V27 NULLS FIRST, V28 NULLS FIRST
LIMIT 5
