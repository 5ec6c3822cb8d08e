"""Select a size-limited sample of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, when, xxhash64

MAX_CLASSES = 10_000


def sample_training_labels(
    labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and ``label_col`` by id hash, keeping all rows if they fit.

    The largest classes are downsampled first so that rare classes are kept in full. Rows with a null id
    or label, and ids with conflicting labels, are dropped.
    """
    labelled = (
        labels.select(col("doc_id").cast("long"), label_col).dropna().groupBy("doc_id")
    )
    labelled = labelled.agg(
        when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias(label_col)
    ).dropna()
    class_counts = labelled.groupBy(label_col).count().limit(MAX_CLASSES + 1).toArrow()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"The column {label_col} has more than {MAX_CLASSES} different values."
        )

    quota, remaining = max_rows, max_rows
    for i, class_size in enumerate(sorted(class_counts["count"].to_pylist())):
        quota = remaining / (len(class_counts) - i)
        remaining -= min(class_size, quota)

    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * col("count")
    sampled = labelled.join(
        broadcast(labels.sparkSession.createDataFrame(class_counts)), label_col
    ).filter(sample_key < quota)
    return (
        sampled.orderBy(sample_key, "doc_id")
        .limit(max_rows)
        .select("doc_id", label_col)
    )
