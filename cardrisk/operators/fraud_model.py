"""A fraud classifier trained on earlier days and applied to the last ones.

Logistic regression on standardized columns: it trains in a few passes over the
rows, its size doesn't grow with them, and a stored model is a few kilobytes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.schema import FRAUD_LABELS, V_COLUMNS

NUMBERS = [*V_COLUMNS, "amount_log", "amount_z_score", "hour_sin", "hour_cos", "time_since_prev_tx"]


def _with_inputs(rows: DataFrame) -> DataFrame:
    """Add the model's inputs; a missing value becomes 0 and is marked by a second input."""
    value = {f"in_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0)) for c in NUMBERS}
    missing = {f"no_{c}": F.col(c).isNull().cast("double") for c in NUMBERS}
    return rows.withColumns(value | missing)


def first_held_out_date(fact: DataFrame, holdout_days: int):
    """The earliest of the last ``holdout_days`` distinct dates (None without dates)."""
    last = fact.select("transaction_date").where(F.col("transaction_date").isNotNull()).distinct()
    return last.orderBy(F.desc("transaction_date")).limit(holdout_days).agg(F.min("transaction_date")).collect()[0][0]


def train_fraud_model(rows: DataFrame, path: str) -> None:
    """Train on the rows labelled 0 or 1 and store the model at ``path``.

    With fewer than two labels the stored model gives that label (or 0) to every row.
    """
    labelled = _with_inputs(rows.where(F.col("is_fraud").isin(FRAUD_LABELS)))
    labelled = labelled.withColumn("label", F.col("is_fraud").cast("double"))
    labels = [r[0] for r in labelled.select("label").distinct().collect()]
    inputs = [c for c in labelled.columns if c.startswith(("in_", "no_"))]
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    if len(labels) < 2:
        model = PipelineModel([])
        path_label = labels[0] if labels else 0.0
    else:
        model = Pipeline(stages=[assemble, LogisticRegression(regParam=1e-3, maxIter=50)]).fit(labelled)
        path_label = None
    model.write().overwrite().save(f"{path}/model")
    rows.sparkSession.createDataFrame([(path_label,)], "only_label double").write.mode("overwrite").parquet(
        f"{path}/only_label"
    )


def fraud_probability(rows: DataFrame, path: str) -> DataFrame:
    """The rows with ``fraud_probability`` (0 to 1, never NULL) by the model stored at ``path``."""
    only = rows.sparkSession.read.parquet(f"{path}/only_label").collect()[0][0]
    if only is not None:
        return rows.withColumn("fraud_probability", F.lit(only))
    scored = PipelineModel.load(f"{path}/model").transform(_with_inputs(rows))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("fraud_probability"))
