"""The configuration of a pipeline, read from a TOML file. ``pipeline.example.toml`` shows every key."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from tiffin.learning.language_model import ReviewModel
from tiffin.sources.topic import FileTopic, KafkaTopic
from tiffin.storage.lakehouse import LakehouseConfig
from tiffin.storage.tables import INPUT_TABLES


@dataclass(frozen=True)
class PipelineConfig:
    """Source, storage and runtime settings for a pipeline.

    Attributes:
        lakehouse: Names and storage locations of the lakehouse layers.
        topic: Source of the order messages.
        inputs: Parquet paths by input table name. Omitted tables must already exist in the catalog.
        time_zone: Time zone for hourly aggregations in the gold layer.
        review_model: Optional model that labels reviews instead of the lexicon.
        spark: Settings for the Spark session.
    """

    lakehouse: LakehouseConfig
    topic: KafkaTopic | FileTopic
    inputs: Mapping[str, str] = field(default_factory=dict)
    time_zone: str = "UTC"
    review_model: ReviewModel | None = None
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        known = [table.name for table in INPUT_TABLES]
        if unknown := sorted(set(self.inputs) - set(known)):
            raise ValueError(f"Unknown inputs {unknown}; the inputs are {known}.")


def load_config(path: Path | str) -> PipelineConfig:
    """Load a TOML config file. Unknown or missing required keys raise ValueError rather than defaulting silently."""
    raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    lakehouse = raw_config.pop("lakehouse", {})
    topic = raw_config.pop("topic", {})
    topic_type = FileTopic if "path" in topic else KafkaTopic
    try:
        if "review_model" in raw_config:
            raw_config["review_model"] = ReviewModel(**raw_config["review_model"])
        return PipelineConfig(
            LakehouseConfig(**lakehouse), topic_type(**topic), **raw_config
        )
    except TypeError as exc:
        raise ValueError(f"{path}: {exc}") from None
