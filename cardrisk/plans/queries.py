"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``card_txn_raw``, ``card_txn_feed``, ``fraud_fact``, ``fraud_daily``,
``fraud_hourly``, one Parquet file or folder each) and returns a DataFrame.
Jobs that write tables write them under a fresh folder inside the session's
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import flag, off_peak_flags, risk_category
from cardrisk.operators import feed as feed_ops, history, profile, quality, reconcile
from cardrisk.operators.calibration import review_decisions, train_calibrated_model
from cardrisk.operators.chargebacks import current_labels, restated_fraud
from cardrisk.operators.decayed_rates import decayed_fraud_rates
from cardrisk.operators.drift import model_input_drift as drift_op
from cardrisk.operators.features import (
    amount_statistics as amount_stats,
    deduplicate,
    transaction_features as features_op,
    with_amount_z,
    with_calendar,
)
from cardrisk.operators.fraud_model import first_held_out_date
from cardrisk.operators.isolation import anomaly_scores
from cardrisk.operators.merge import create_table, merge_into
from cardrisk.operators.upsert import upsert_scored
from cardrisk.operators.scoring import high_value_cutoffs as cutoffs_op, with_day_rank
from cardrisk.operators.staging import conform_raw, stage_transactions
from cardrisk.operators.neighbours import component_vector, nearest_rows
from cardrisk.operators.patterns import PATTERN_INPUTS, fraud_patterns as patterns_op
from cardrisk.operators.quantile_sketches import daily_sketches, trailing_quantiles
from cardrisk.operators.summary_deltas import refresh_summaries, start_summaries
from cardrisk.operators.summaries import SUMMARY_INPUTS, daily_summary as daily_op, hourly_summary as hourly_op
from cardrisk.plans import jobs
from cardrisk.schema import FACT_COLUMNS, RAW_COLUMNS, V_COLUMNS
from cardrisk.session import materialize, scratch_dir
from cardrisk.settings import DEFAULT_SETTINGS
from cardrisk.sources import fs
from cardrisk.sources.tables import partitioned_sink, preview

BUSIEST_DAY = "2013-09-07"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of a folder of tables, or of the folder a build wrote its tables to."""
    root = folder.rstrip("/")
    path = f"{root}/{name}.parquet"
    if not fs.exists(spark, path):
        path = f"{root}/{jobs.RAW_TABLE if name == 'card_txn_raw' else name}"
    return spark.read.parquet(path)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return conform_raw(table(spark, folder, "card_txn_raw"))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_transactions(_raw(spark, folder))


def _fact(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The fact of the raw rows; with ``columns`` only these, at the cost of these."""
    return jobs.build_fact(table(spark, folder, "card_txn_raw"), columns=list(columns) or FACT_COLUMNS)


SCORED_COLUMNS = ["transaction_id", "transaction_timestamp", "transaction_date", "transaction_amount", "is_fraud"]


def _stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "fraud_fact")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "card_txn_feed")


# Layers built from raw rows -------------------------------------------------


def staged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row staged: key, event timestamp, renamed amount and label; repeats kept."""
    return _staged(spark, folder)


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction with calendar, gap, log-amount and global z-score features."""
    return features_op(_staged(spark, folder))


def scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The scored fact built from the raw rows: one row per transaction with every flag."""
    return _fact(spark, folder)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, fraud, anomaly and review metrics of the fact built from the raw rows."""
    return daily_op(_fact(spark, folder, *SUMMARY_INPUTS))


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume, fraud, anomaly and review metrics of the fact built from the raw rows."""
    return hourly_op(_fact(spark, folder, *SUMMARY_INPUTS))


def amount_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Global amount statistics over all raw rows, repeats included (the z-score inputs)."""
    return amount_stats(_staged(spark, folder))


def amount_z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: the global z-score, its risk tier and the three-sigma outlier flag."""
    staged = _staged(spark, folder)
    rows = with_amount_z(deduplicate(staged), amount_stats(staged))
    z = F.col("amount_z_score")
    return rows.select(
        "transaction_id",
        "transaction_timestamp",
        "amount",
        "amount_z_score",
        flag(F.abs(z) >= DEFAULT_SETTINGS.outlier_sigma).alias("is_amount_outlier_3sigma"),
        risk_category(z).alias("amount_risk_category"),
    )


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    rows = deduplicate(_staged(spark, folder))
    return rows.withColumn("transaction_date", F.to_date("transaction_timestamp"))


def daily_percent_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: the percent rank of its amount among its day's transactions."""
    rows = materialize(_dated(spark, folder).select("transaction_id", "transaction_date", "amount"), "dated_amounts")
    return with_day_rank(rows).select("transaction_id", "transaction_date", "amount", "day_rows", "day_rank")


def high_value_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the least amount reaching the top-1% percent rank and the rows at or above it."""
    return cutoffs_op(_dated(spark, folder).select("transaction_date", "amount"))


def calendar_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: date, hour, weekday, cyclical hour and the time-of-day bands."""
    rows = with_calendar(deduplicate(_staged(spark, folder)))
    return rows.withColumns(off_peak_flags("hour_of_day")).select(
        "transaction_id",
        "transaction_timestamp",
        "transaction_date",
        "hour_of_day",
        "day_of_week",
        "hour_sin",
        "hour_cos",
        "is_evening_tx",
        "is_late_night_tx",
        "is_off_peak_tx",
    )


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in a fixed order, as a preview of what was loaded."""
    order = ["Time", "Amount", "Class", *V_COLUMNS]
    return preview(_raw(spark, folder), order, n).select(*RAW_COLUMNS)


# Data tests ------------------------------------------------------------------


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four declared data tests on the raw rows."""
    return quality.source_quality(_raw(spark, folder))


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four declared data tests on the staged rows (keys may repeat here)."""
    return quality.staging_quality(_staged(spark, folder))


def fact_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen declared data tests on the stored fact."""
    return quality.fact_quality(_stored_fact(spark, folder))


def fact_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once in the fact, with how often."""
    return quality.check_unique(_stored_fact(spark, folder), "transaction_id")


def fact_unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Risk-tier and label values outside their accepted sets in the stored fact."""
    return quality.unaccepted_values(_stored_fact(spark, folder))


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the raw table has the Time, Amount and Class columns (schema only)."""
    return quality.required_columns(table(spark, folder, "card_txn_raw"))


def label_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the raw fraud-label rate lies strictly between 0 and 1%."""
    s = DEFAULT_SETTINGS
    return quality.label_rate(table(spark, folder, "card_txn_raw"), "Class", s.label_rate_low, s.label_rate_high)


def negative_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows with a negative amount (zero is valid)."""
    bad = quality.check_expression(_stored_fact(spark, folder), "transaction_amount >= 0")
    return bad.select("transaction_id", "transaction_date", "transaction_amount")


def reconcile_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose stored daily review count differs from a recount of the stored fact."""
    return reconcile.reconcile_daily(_stored_fact(spark, folder), table(spark, folder, "fraud_daily"))


def reconcile_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Date-hours whose stored hourly review count differs from a recount of the fact."""
    return reconcile.reconcile_hourly(_stored_fact(spark, folder), table(spark, folder, "fraud_hourly"))


def reconcile_all_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored daily count that differs from a recount of the stored fact."""
    return reconcile.reconcile_all_daily_metrics(_stored_fact(spark, folder), table(spark, folder, "fraud_daily"))


def rollup_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and counts where the stored hourly rows do not add up to the daily row."""
    return reconcile.rollup_consistency(table(spark, folder, "fraud_daily"), table(spark, folder, "fraud_hourly"))


def data_tests_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 24 data tests over the stored tables, without gating."""
    return jobs.data_tests(*[table(spark, folder, t) for t in ("card_txn_raw", "fraud_fact", "fraud_daily", "fraud_hourly")])


# Stored fact and summaries ---------------------------------------------------


def fact_for_date(spark: SparkSession, folder: str, day: str = BUSIEST_DAY) -> DataFrame:
    """The stored fact rows of one date (the busiest day by default), unchanged."""
    fact = _stored_fact(spark, folder)
    return fact.where(F.col("transaction_date") == F.lit(day).cast("date"))


def daily_summary_from_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary rebuilt from the fact as stored, damage included."""
    return daily_op(_stored_fact(spark, folder))


def hourly_summary_from_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly summary rebuilt from the fact as stored, damage included."""
    return hourly_op(_stored_fact(spark, folder))


# Reports over the fact built from raw rows ------------------------------------


# Feed --------------------------------------------------------------------------


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined feed records with reasons, written as a table and read back."""
    out = feed_ops.quarantine(_feed(spark, folder))
    path = scratch_dir(spark, "feed_quarantine")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records delivered more than once, with their delivery counts."""
    return feed_ops.replays(_feed(spark, folder))


def feed_batch_profile(spark: SparkSession, folder: str, lateness: int = 3600) -> DataFrame:
    """Per delivery batch: deliveries, records, invalid, fraud and late records, arrival span."""
    return feed_ops.batch_profile(_feed(spark, folder), lateness)


def relabelled_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transactions the feed resent with a different label, as after a chargeback."""
    return feed_ops.relabels(_raw(spark, folder), _feed(spark, folder))


def feed_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records equal to a raw transaction, which an upsert must not add again."""
    return feed_ops.resends(_raw(spark, folder), _feed(spark, folder))


def feed_touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: the new, late and fraud feed transactions an upsert adds."""
    return feed_ops.touched_dates(_raw(spark, folder), _feed(spark, folder))


# Jobs that write tables ------------------------------------------------------


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the raw table under a fresh folder, gated by the 24 data tests."""
    target = scratch_dir(spark, "gated_build")
    return jobs.gated_build(table(spark, folder, "card_txn_raw"), target)


def partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored fact partitioned by date and return the stored copy."""
    target = scratch_dir(spark, "fact")
    return partitioned_sink(_fact(spark, folder), target).select(*FACT_COLUMNS)


def incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Create the staged table from raw rows, then upsert every feed record into it."""
    path = scratch_dir(spark, "merge_table")
    create_table(deduplicate(_staged(spark, folder)), path)
    batch = feed_ops.staged_feed(_feed(spark, folder))
    return merge_into(path, batch)


def append_feed_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's valid records to the raw rows, rebuild, and return the daily summary."""
    target = scratch_dir(spark, "append_refresh")
    jobs.store_raw(table(spark, folder, "card_txn_raw"), target)
    return jobs.append_feed_and_refresh(spark, _feed(spark, folder), target).daily


def incremental_scored_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored fact to a partitioned table, then upsert the transactions that arrived after it.

    New rows are scored against the mean and deviation of the stored amounts.
    """
    path = scratch_dir(spark, "scored_upsert")
    stored = _stored_fact(spark, folder)
    partitioned_sink(stored, path)
    stats = stored.agg(
        F.avg("transaction_amount").alias("m"), F.stddev_samp("transaction_amount").alias("s")
    ).collect()[0]
    upsert_scored(path, feed_ops.first_arrivals(table(spark, folder, "fact_arrivals")), stats["m"], stats["s"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def summary_delta_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Both summaries of the stored fact, brought up to date with its arrivals from the changed rows; the hourly one."""
    target, stored = scratch_dir(spark, "summaries"), _stored_fact(spark, folder)
    start_summaries(stored, target)
    refresh_summaries(stored, table(spark, folder, "fact_arrivals"), target)
    return spark.read.parquet(f"{target}/fraud_hourly")


def amount_quantiles_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of each day's amounts, then read from the sketches the quantiles of every seven days."""
    sketches = materialize(daily_sketches(_stored_fact(spark, folder)), "amount_sketches")
    return trailing_quantiles(sketches, 7, {"median": 0.5, "p90": 0.9, "p99": 0.99})


def similar_transactions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each transaction that only the feed brings, the ``k`` loaded frauds nearest to it by V1 to V28."""
    raw, feed = _raw(spark, folder), _feed(spark, folder)
    loaded = feed_ops.sharing_a_time(raw, feed).select(feed_ops.body_key().alias("record"))
    new = feed_ops.first_arrivals(feed).withColumnsRenamed({"time_seconds": "Time", "amount": "Amount"})
    new = new.withColumn("record", feed_ops.body_key()).join(loaded, "record", "left_anti")
    frauds = raw.where(F.col("Class") == 1).withColumn("record", feed_ops.body_key()).dropDuplicates(["record"])
    frauds = materialize(
        frauds.select(
            F.monotonically_increasing_id().alias("known"), F.col("Time").alias("fraud_time"), F.col("Amount").alias("fraud_amount"),
            component_vector().alias("vector"),
        ),
        "known_frauds",
    )
    near = nearest_rows(new.select(F.col("first_feed_seq").alias("id"), component_vector().alias("vector")), frauds.select("known", "vector"), k)
    return near.join(frauds, "known").select(F.col("id").alias("first_feed_seq"), "rank", "fraud_time", "fraud_amount", "distance")


def calibrated_fraud_probability(spark: SparkSession, folder: str, holdout_days: int = 4, review_cost: float = 5.0) -> DataFrame:
    """Transactions of the last days with calibrated fraud probabilities and the cheapest review decision."""
    fact = materialize(jobs.build_fact(_raw(spark, folder)).where(F.col("transaction_date").isNotNull()), "scored")
    path, last_days = scratch_dir(spark, "calibrated_model"), _from_date(first_held_out_date(fact, holdout_days))
    train_calibrated_model(fact.where(~last_days), path, review_cost)
    return review_decisions(fact.where(last_days), path).select(*SCORED_COLUMNS, "fraud_probability", "threshold", "needs_review")


def label_free_anomaly_scores(spark: SparkSession, folder: str, holdout_days: int = 4) -> DataFrame:
    """Every transaction with how unlike those before the last days it is; labels play no part."""
    fact = materialize(jobs.build_fact(_raw(spark, folder)), "scored")
    usual = fact.where(~_from_date(first_held_out_date(fact, holdout_days)))
    return anomaly_scores(fact, usual).select(*SCORED_COLUMNS, "anomaly_score")


def _from_date(first) -> Column:
    """True for dates from ``first`` on, and for NULL."""
    return F.coalesce(F.col("transaction_date") >= F.lit(first).cast("date"), F.lit(True))


def fraud_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of tier, time of day and extreme components with a higher fraud rate than their parts."""
    labelled = _fact(spark, folder, *PATTERN_INPUTS).where(F.col("is_fraud").isin(0, 1))
    return patterns_op(materialize(labelled, "labelled"))


def decayed_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per hour over all hours so far, with weights that halve every day."""
    return decayed_fraud_rates(_fact(spark, folder, "transaction_timestamp", "transaction_date", "hour_of_day", "is_fraud"))


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival date and model input, how far its values have moved from the loaded ones."""
    return drift_op(_raw(spark, folder), _feed(spark, folder))


def review_changes_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded transactions whose tier or priority flags change once the feed is scored with them."""
    scores = {
        "z_score": "amount_z_score",
        "risk_category": "amount_risk_category",
        "high_value": "is_priority_high_value",
        "off_peak": "is_priority_off_peak",
        "review": "is_priority_review",
    }
    known = ["transaction_id", "transaction_timestamp", "transaction_amount", "is_fraud"]
    raw, records = _raw(spark, folder), feed_ops.distinct_records(_feed(spark, folder)).where(feed_ops.is_valid())
    scored = lambda rows, name: jobs.build_fact(rows, columns=[*known, *scores.values()]).withColumnsRenamed({c: f"{name}_{s}" for s, c in scores.items()})
    after = scored(raw.unionByName(records.select(*raw.columns)), "new").drop(*known[1:])
    differs = [F.col(f"old_{s}") != F.col(f"new_{s}") for s in ("risk_category", "high_value", "off_peak")]
    both = scored(raw, "old").join(after, "transaction_id").where(differs[0] | differs[1] | differs[2])
    return both.select(*known, *[f"{when}_{s}" for s in scores for when in ("old", "new")])


def repair_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact repaired from its own rows, with both summaries rebuilt under a fresh folder."""
    return jobs.repair_fact(_stored_fact(spark, folder), scratch_dir(spark, "repair")).select(*FACT_COLUMNS)


def chargeback_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: frauds as loaded and under each transaction's latest label."""
    labels = current_labels(_raw(spark, folder), _feed(spark, folder))
    return restated_fraud(materialize(labels, "current_labels"))


def fraud_model(spark: SparkSession, folder: str, holdout_days: int = 4) -> DataFrame:
    """Transactions of the last days with the fraud probability of a model trained on earlier days."""
    model = scratch_dir(spark, "fraud_model")
    scored = jobs.score_last_days(materialize(_fact(spark, folder), "fact"), model, holdout_days)
    return scored.select(
        "transaction_id",
        "transaction_timestamp",
        "transaction_date",
        "transaction_amount",
        "is_fraud",
        "fraud_probability",
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: amount and velocity features from earlier transactions only."""
    return history.point_in_time_features(deduplicate(_staged(spark, folder)))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and distinct values, mean, deviation, extremes and quartiles of every raw column."""
    return profile.column_profile(_raw(spark, folder))
