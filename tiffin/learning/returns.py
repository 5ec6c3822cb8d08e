"""Predict which customers will order again, to identify those at risk of churn."""

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    when,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import MICROS_PER_DAY, micros_between
from tiffin.learning.training import save_model, repartition_for_training
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize
from tiffin.storage.tables import GOLD, Table

log = logging.getLogger(__name__)

RETURN_SCORES = Table(GOLD, "customer_return_scores")
RETURN_MODEL_QUALITY = Table(GOLD, "return_model_quality")

_FEATURES = ["silence", "pace", "last_week", "last_month"]


def score_returns(
    lake: Lakehouse, orders: DataFrame, as_of: datetime, days: int = 28
) -> DataFrame:
    """Write and return each customer's probability of ordering within ``days`` after ``as_of``.

    The model is trained on a customer snapshot from ``days`` earlier, so all labels are known by
    ``as_of``. Later orders are used only to compute ``returned`` and the area under the ROC curve.
    """
    train_cutoff = as_of - timedelta(days=days)
    snapshots = materialize(_build_features(orders, [train_cutoff, as_of], days))
    examples, customers = (
        snapshots.filter(col("as_of") == cutoff) for cutoff in (train_cutoff, as_of)
    )

    example_count, returned_count = _count_outcomes(examples)
    if 0 < returned_count < example_count:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-5),
        ]
        model = Pipeline(stages=stages).fit(
            repartition_for_training(examples, example_count, "customer_id")
        )
        save_model(lake, "customer_return", model)
        scored = model.transform(customers).withColumn(
            "return_probability", vector_to_array("probability")[1]
        )
    else:
        # Training needs both classes, so fall back to the smoothed base rate for every customer.
        scored = customers.withColumn(
            "return_probability", lit((returned_count + 1) / (example_count + 2))
        )

    scores = lake.replace(
        RETURN_SCORES,
        scored.select("customer_id", "prior_orders", "returned", "return_probability"),
    )
    _report_metrics(lake, scores)
    return scores


def _build_features(orders: DataFrame, cutoffs: list[datetime], days: int) -> DataFrame:
    """Compute each customer's features at each cutoff, labelled by whether they ordered in the next ``days``."""
    age = micros_between("order_timestamp", "as_of") / MICROS_PER_DAY
    past_age = when(age > 0, age)
    features = {
        "silence": F.min(past_age),
        # Orders per week, smoothed for customers with a short history.
        "pace": 7 * count(past_age) / (F.max(past_age) + 14),
        "last_week": count_if(past_age <= 7),
        "last_month": count_if(past_age <= 28),
    }
    return (
        orders.filter(all_not_null("customer_id", "order_timestamp"))
        .withColumn("as_of", explode(lit(cutoffs)))
        .groupBy("customer_id", "as_of")
        .agg(
            count(past_age).alias("prior_orders"),
            bool_or((age <= 0) & (age > -days)).alias("returned"),
            *(log1p(features[name]).alias(name) for name in _FEATURES),
        )
        .filter(col("prior_orders") > 0)
        .withColumn("label", col("returned").cast("double"))
    )


def _count_outcomes(customers: DataFrame) -> tuple[int, int]:
    return tuple(customers.agg(count("*"), count_if("returned")).first())


def _report_metrics(lake: Lakehouse, scores: DataFrame) -> None:
    customer_count, returned_count = _count_outcomes(scores)
    auc = None
    if 0 < returned_count < customer_count:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="return_probability", numBins=0
        )
        auc = evaluator.evaluate(
            scores.withColumn("label", col("returned").cast("double"))
        )
    metrics = lake.spark.sql(
        "SELECT CAST(? AS BIGINT) AS customers, CAST(? AS BIGINT) AS returned, CAST(? AS DOUBLE) AS area_under_roc",
        [customer_count, returned_count, auc],
    )
    lake.replace(RETURN_MODEL_QUALITY, metrics)
    log.info(
        "Return model: area under the ROC curve %s over %d customers",
        auc,
        customer_count,
    )
