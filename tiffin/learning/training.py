"""Shared helpers for ML jobs: partitioning training data and saving models."""

import math
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tiffin.storage.lakehouse import Lakehouse

ROWS_PER_TRAINING_TASK = 50_000
_SUCCESS_MARKER = "_SUCCESS"


def repartition_for_training(rows: DataFrame, row_count: int, key: str) -> DataFrame:
    """Repartition and sort by ``key`` so that the layout depends only on the data.

    An optimiser runs one job per iteration, so a small dataset should use few partitions. A
    deterministic layout also makes training reproducible.
    """
    return rows.repartition(
        math.ceil(row_count / ROWS_PER_TRAINING_TASK), key
    ).sortWithinPartitions(key)


def save_model(lake: Lakehouse, name: str, model: PipelineModel) -> str:
    """Save the model as a new version under ``models/<name>`` and return its path."""
    version_dir = (
        lake.root / "models" / name / datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    )
    model.write().save(version_dir.uri)
    (version_dir / _SUCCESS_MARKER).write_bytes(b"")
    return version_dir.uri


def get_latest_model_path(lake: Lakehouse, name: str) -> str | None:
    """Return the path of the latest fully saved version, or ``None`` if there is none."""
    model_dir = lake.root / "models" / name
    version_dirs = (model_dir / version for version in reversed(model_dir.children()))
    return next(
        (
            version_dir.uri
            for version_dir in version_dirs
            if (version_dir / _SUCCESS_MARKER).exists()
        ),
        None,
    )
