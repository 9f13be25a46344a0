"""A fraud model whose probabilities match observed rates, with the review threshold that costs least.

Two models, each trained on every other day, score the days they haven't seen.
An isotonic regression over these scores turns those of a model trained on all
days into probabilities.  The same unseen scores give the threshold's cost.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.fraud_model import fraud_probability, train_fraud_model
from cardrisk.schema import FRAUD_LABELS
from cardrisk.session import materialize
from cardrisk.sources import fs

MAX_THRESHOLDS = 500
NEVER = 2.0  # a threshold that no probability reaches


def train_calibrated_model(rows: DataFrame, path: str, review_cost: float = 5.0) -> None:
    """Train on the rows labelled 0 or 1 and store the model, its calibration and the threshold at ``path``.

    ``review_cost`` is the cost of one review, in the unit of the amounts; a fraud
    that isn't reviewed costs its amount.
    """
    known = rows.where(F.col("is_fraud").isin(FRAUD_LABELS))
    train_fraud_model(known, f"{path}/all_days")
    odd = F.datediff("transaction_date", F.lit("1970-01-01")) % 2 == 1
    unseen = []
    for number, (learned, scored) in enumerate([(odd, ~odd), (~odd, odd)]):
        train_fraud_model(known.where(learned), f"{path}/half_{number}")
        unseen.append(fraud_probability(known.where(scored), f"{path}/half_{number}"))
    scores = unseen[0].unionByName(unseen[1]).select(
        F.col("fraud_probability").alias("score"), F.col("is_fraud").cast("double").alias("label"), F.coalesce("transaction_amount", F.lit(0.0)).alias("amount")
    )
    scores = materialize(scores, "unseen_scores")
    threshold = NEVER
    if scores.select("label").distinct().count() == 2:
        calibration = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability").fit(scores)
        calibration.write().overwrite().save(f"{path}/calibration")
        threshold = cheapest_threshold(calibration.transform(scores), sorted(set(calibration.predictions.toArray())), review_cost)
    rows.sparkSession.createDataFrame([(threshold,)], "threshold double").write.mode("overwrite").parquet(f"{path}/threshold")


def cheapest_threshold(scored: DataFrame, candidates: list[float], review_cost: float) -> float:
    """The candidate that costs least if all rows with at least that probability are reviewed, or ``NEVER``."""
    candidates = [float(c) for c in candidates[:: len(candidates) // MAX_THRESHOLDS + 1]]
    passed = F.size(F.filter(F.array(*map(F.lit, candidates)), lambda c: F.col("probability") >= c))
    groups = scored.groupBy(passed.alias("passed")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount") * F.col("label")).alias("lost")).collect()
    # With the i-th candidate as threshold, the rows that passed more than i of them are reviewed.
    cost = lambda i: sum(g["n"] * review_cost if g["passed"] > i else g["lost"] for g in groups)
    return min(enumerate([*candidates, NEVER]), key=lambda item: (cost(item[0]), -item[1]))[1]


def review_decisions(rows: DataFrame, path: str) -> DataFrame:
    """The rows with ``fraud_probability``, ``threshold`` and ``needs_review``, by what is stored at ``path``.

    A model that has seen one label only gives that label, or 0 without any.
    """
    spark = rows.sparkSession
    threshold = spark.read.parquet(f"{path}/threshold").first()[0]
    scored = fraud_probability(rows, f"{path}/all_days")
    if fs.exists(spark, f"{path}/calibration"):
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
        scored = calibration.transform(scored.withColumnRenamed("fraud_probability", "score")).withColumnRenamed("probability", "fraud_probability")
    return scored.select(*rows.columns, "fraud_probability").withColumn("threshold", F.lit(threshold)).withColumn(
        "needs_review", F.col("fraud_probability") >= F.lit(threshold)
    )
