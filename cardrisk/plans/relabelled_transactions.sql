-- Raw transactions the feed resent with a different non-NULL label, with the earliest arrival.
WITH raw_d AS (
    SELECT DISTINCT CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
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
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS "Amount", "Class" AS raw_class
    FROM card_txn_raw WHERE "Class" IS NOT NULL
), feed_d AS (
    SELECT DISTINCT ON (feed_seq) CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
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
           CASE WHEN isnan("Amount") THEN NULL ELSE "Amount" END AS "Amount", "Class" AS feed_class, arrived_at
    FROM card_txn_feed WHERE "Class" IS NOT NULL
)
SELECT r."Time", r."V1", r."V2", r."V3", r."V4", r."V5", r."V6", r."V7", r."V8", r."V9", r."V10", r."V11", r."V12", r."V13", r."V14", r."V15", r."V16", r."V17", r."V18", r."V19", r."V20", r."V21", r."V22", r."V23", r."V24", r."V25", r."V26", r."V27", r."V28", r."Amount", r.raw_class, f.feed_class, min(f.arrived_at) AS first_arrived_at
FROM raw_d r JOIN feed_d f
  ON r."Time" IS NOT DISTINCT FROM f."Time"
      AND r."V1" IS NOT DISTINCT FROM f."V1"
      AND r."V2" IS NOT DISTINCT FROM f."V2"
      AND r."V3" IS NOT DISTINCT FROM f."V3"
      AND r."V4" IS NOT DISTINCT FROM f."V4"
      AND r."V5" IS NOT DISTINCT FROM f."V5"
      AND r."V6" IS NOT DISTINCT FROM f."V6"
      AND r."V7" IS NOT DISTINCT FROM f."V7"
      AND r."V8" IS NOT DISTINCT FROM f."V8"
      AND r."V9" IS NOT DISTINCT FROM f."V9"
      AND r."V10" IS NOT DISTINCT FROM f."V10"
      AND r."V11" IS NOT DISTINCT FROM f."V11"
      AND r."V12" IS NOT DISTINCT FROM f."V12"
      AND r."V13" IS NOT DISTINCT FROM f."V13"
      AND r."V14" IS NOT DISTINCT FROM f."V14"
      AND r."V15" IS NOT DISTINCT FROM f."V15"
      AND r."V16" IS NOT DISTINCT FROM f."V16"
      AND r."V17" IS NOT DISTINCT FROM f."V17"
      AND r."V18" IS NOT DISTINCT FROM f."V18"
      AND r."V19" IS NOT DISTINCT FROM f."V19"
      AND r."V20" IS NOT DISTINCT FROM f."V20"
      AND r."V21" IS NOT DISTINCT FROM f."V21"
      AND r."V22" IS NOT DISTINCT FROM f."V22"
      AND r."V23" IS NOT DISTINCT FROM f."V23"
      AND r."V24" IS NOT DISTINCT FROM f."V24"
      AND r."V25" IS NOT DISTINCT FROM f."V25"
      AND r."V26" IS NOT DISTINCT FROM f."V26"
      AND r."V27" IS NOT DISTINCT FROM f."V27"
      AND r."V28" IS NOT DISTINCT FROM f."V28"
      AND r."Amount" IS NOT DISTINCT FROM f."Amount"
 AND r.raw_class <> f.feed_class
GROUP BY ALL
