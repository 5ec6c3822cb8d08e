"""Customer segmentation by order frequency, average order value and basket size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit, log1p, stddev_pop, struct

from tiffin.functions.nulls import all_not_null
from tiffin.learning.training import repartition_for_training
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize
from tiffin.storage.tables import GOLD, Table

CUSTOMER_SEGMENTS = Table(GOLD, "customer_segments")
SEGMENT_PROFILES = Table(GOLD, "segment_profiles")

# Maps each raw feature to its scaled column: log-transformed, then standardised to mean 0 and variance 1.
_SCALED_FEATURES = {
    "total_orders": "orders_scaled",
    "avg_amount": "amount_scaled",
    "avg_lines": "lines_scaled",
}


def segment_customers(
    lake: Lakehouse, orders: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster all customers with k-means. Write each segment's size and centroid, and the customer assignments."""
    customers = materialize(
        orders.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            (F.sum("amount").cast("double") / count("*")).alias("avg_amount"),
            avg("line_count").alias("avg_lines"),
        )
    )
    features, customer_count, has_variance = _scale_features(customers)
    # Spark's k-means needs at least two distinct points.
    if has_variance:
        k_means = KMeans(
            k=segments,
            seed=seed,
            maxIter=60,
            tol=0.005,
            featuresCol="point",
            predictionCol="segment",
        )
        assigned = k_means.fit(
            repartition_for_training(features, customer_count, "customer_id")
        ).transform(features)
    else:
        assigned = features.withColumn("segment", lit(0))
    means = (
        avg(name).alias(name)
        for name in (*_SCALED_FEATURES.values(), *_SCALED_FEATURES)
    )
    lake.replace(
        SEGMENT_PROFILES,
        assigned.groupBy("segment").agg(count("*").alias("customers"), *means),
    )
    return lake.replace(
        CUSTOMER_SEGMENTS, assigned.select(*customers.columns, "segment")
    )


def _scale_features(customers: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the customers with scaled features and a ``point`` vector, their count, and whether any feature varies."""
    log_features = {
        scaled_col: log1p(greatest(raw_col, lit(0)))
        for raw_col, scaled_col in _SCALED_FEATURES.items()
    }
    stat_exprs = (
        struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
        for value in log_features.values()
    )
    customer_count, *stats = customers.agg(count("*"), *stat_exprs).first()
    scaled = {
        name: (value - mean) / stddev if varies else lit(0.0)
        for (name, value), (mean, stddev, varies) in zip(log_features.items(), stats)
    }
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="point")
    return (
        assembler.transform(customers.withColumns(scaled)),
        customer_count,
        any(varies for *_, varies in stats),
    )
