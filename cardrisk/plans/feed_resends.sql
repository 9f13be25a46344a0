-- Distinct feed records equal in all 31 fields (NaN as NULL) to at least one raw row.
WITH raw_copies AS (
    SELECT CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
           CASE WHEN isnan("V1") THEN NULL ELSE "V1" END AS "V1",
           CASE WHEN isnan("V2") THEN NULL ELSE "V2" END AS "V2",
           CASE WHEN isnan("V3") THEN NULL ELSE "V3" END AS "V3",
           CASE WHEN isnan("V4") THEN NULL ELSE "V4" END AS "V4",
           CASE WHEN isnan("V5") THEN NULL ELSE "V5" END AS "V5",
           CASE WHEN isnan("V6") THEN NULL ELSE "V6" END AS "V6",
           CASE WHEN isnan("V7") THEN NULL ELSE "V7" END AS "V7",
           CASE WHEN isnan("V8") THEN NULL ELSE "V8" END AS "V8",
           CASE WHEN isnan("V9") THEN NULL ELSE "V9" END AS "V9",
           CASE WHEN isnan("V10") THEN NULL ELSE "V10" END AS "V10",
           CASE WHEN isnan("V11") THEN NULL ELSE "V11" END AS "V11",
           CASE WHEN isnan("V12") THEN NULL ELSE "V12" END AS "V12",
           CASE WHEN isnan("V13") THEN NULL ELSE "V13" END AS "V13",
           CASE WHEN isnan("V14") THEN NULL ELSE "V14" END AS "V14",
           CASE WHEN isnan("V15") THEN NULL ELSE "V15" END AS "V15",
           CASE WHEN isnan("V16") THEN NULL ELSE "V16" END AS "V16",
           CASE WHEN isnan("V17") THEN NULL ELSE "V17" END AS "V17",
           CASE WHEN isnan("V18") THEN NULL ELSE "V18" END AS "V18",
           CASE WHEN isnan("V19") THEN NULL ELSE "V19" END AS "V19",
           CASE WHEN isnan("V20") THEN NULL ELSE "V20" END AS "V20",
           CASE WHEN isnan("V21") THEN NULL ELSE "V21" END AS "V21",
           CASE WHEN isnan("V22") THEN NULL ELSE "V22" END AS "V22",
           CASE WHEN isnan("V23") THEN NULL ELSE "V23" END AS "V23",
           CASE WHEN isnan("V24") THEN NULL ELSE "V24" END AS "V24",
           CASE WHEN isnan("V25") THEN NULL ELSE "V25" END AS "V25",
           CASE WHEN isnan("V26") THEN NULL ELSE "V26" END AS "V26",
           CASE WHEN isnan("V27") THEN NULL ELSE "V27" END AS "V27",
           CASE WHEN isnan("V28") THEN NULL ELSE "V28" END AS "V28",
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS "Amount",
           "Class",
           CAST(count(*) AS BIGINT) AS raw_copies
    FROM card_txn_raw GROUP BY ALL
), records AS (
    SELECT DISTINCT ON (feed_seq) feed_seq, batch_id, arrived_at,
           CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
           CASE WHEN isnan("V1") THEN NULL ELSE "V1" END AS "V1",
           CASE WHEN isnan("V2") THEN NULL ELSE "V2" END AS "V2",
           CASE WHEN isnan("V3") THEN NULL ELSE "V3" END AS "V3",
           CASE WHEN isnan("V4") THEN NULL ELSE "V4" END AS "V4",
           CASE WHEN isnan("V5") THEN NULL ELSE "V5" END AS "V5",
           CASE WHEN isnan("V6") THEN NULL ELSE "V6" END AS "V6",
           CASE WHEN isnan("V7") THEN NULL ELSE "V7" END AS "V7",
           CASE WHEN isnan("V8") THEN NULL ELSE "V8" END AS "V8",
           CASE WHEN isnan("V9") THEN NULL ELSE "V9" END AS "V9",
           CASE WHEN isnan("V10") THEN NULL ELSE "V10" END AS "V10",
           CASE WHEN isnan("V11") THEN NULL ELSE "V11" END AS "V11",
           CASE WHEN isnan("V12") THEN NULL ELSE "V12" END AS "V12",
           CASE WHEN isnan("V13") THEN NULL ELSE "V13" END AS "V13",
           CASE WHEN isnan("V14") THEN NULL ELSE "V14" END AS "V14",
           CASE WHEN isnan("V15") THEN NULL ELSE "V15" END AS "V15",
           CASE WHEN isnan("V16") THEN NULL ELSE "V16" END AS "V16",
           CASE WHEN isnan("V17") THEN NULL ELSE "V17" END AS "V17",
           CASE WHEN isnan("V18") THEN NULL ELSE "V18" END AS "V18",
           CASE WHEN isnan("V19") THEN NULL ELSE "V19" END AS "V19",
           CASE WHEN isnan("V20") THEN NULL ELSE "V20" END AS "V20",
           CASE WHEN isnan("V21") THEN NULL ELSE "V21" END AS "V21",
           CASE WHEN isnan("V22") THEN NULL ELSE "V22" END AS "V22",
           CASE WHEN isnan("V23") THEN NULL ELSE "V23" END AS "V23",
           CASE WHEN isnan("V24") THEN NULL ELSE "V24" END AS "V24",
           CASE WHEN isnan("V25") THEN NULL ELSE "V25" END AS "V25",
           CASE WHEN isnan("V26") THEN NULL ELSE "V26" END AS "V26",
           CASE WHEN isnan("V27") THEN NULL ELSE "V27" END AS "V27",
           CASE WHEN isnan("V28") THEN NULL ELSE "V28" END AS "V28",
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS "Amount",
           "Class"
    FROM card_txn_feed
)
SELECT f.feed_seq, f.batch_id, f.arrived_at, r.raw_copies
FROM records f JOIN raw_copies r
  ON f."Time" IS NOT DISTINCT FROM r."Time"
      AND f."V1" IS NOT DISTINCT FROM r."V1"
      AND f."V2" IS NOT DISTINCT FROM r."V2"
      AND f."V3" IS NOT DISTINCT FROM r."V3"
      AND f."V4" IS NOT DISTINCT FROM r."V4"
      AND f."V5" IS NOT DISTINCT FROM r."V5"
      AND f."V6" IS NOT DISTINCT FROM r."V6"
      AND f."V7" IS NOT DISTINCT FROM r."V7"
      AND f."V8" IS NOT DISTINCT FROM r."V8"
      AND f."V9" IS NOT DISTINCT FROM r."V9"
      AND f."V10" IS NOT DISTINCT FROM r."V10"
      AND f."V11" IS NOT DISTINCT FROM r."V11"
      AND f."V12" IS NOT DISTINCT FROM r."V12"
      AND f."V13" IS NOT DISTINCT FROM r."V13"
      AND f."V14" IS NOT DISTINCT FROM r."V14"
      AND f."V15" IS NOT DISTINCT FROM r."V15"
      AND f."V16" IS NOT DISTINCT FROM r."V16"
      AND f."V17" IS NOT DISTINCT FROM r."V17"
      AND f."V18" IS NOT DISTINCT FROM r."V18"
      AND f."V19" IS NOT DISTINCT FROM r."V19"
      AND f."V20" IS NOT DISTINCT FROM r."V20"
      AND f."V21" IS NOT DISTINCT FROM r."V21"
      AND f."V22" IS NOT DISTINCT FROM r."V22"
      AND f."V23" IS NOT DISTINCT FROM r."V23"
      AND f."V24" IS NOT DISTINCT FROM r."V24"
      AND f."V25" IS NOT DISTINCT FROM r."V25"
      AND f."V26" IS NOT DISTINCT FROM r."V26"
      AND f."V27" IS NOT DISTINCT FROM r."V27"
      AND f."V28" IS NOT DISTINCT FROM r."V28"
      AND f."Amount" IS NOT DISTINCT FROM r."Amount"
      AND f."Class" IS NOT DISTINCT FROM r."Class"
