"""Sources for the order topic: a Kafka-compatible broker or a file archive."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from tiffin import schemas
from tiffin.sources.feeds import Feed, file_feed
from tiffin.sources.succession import filter_successor_messages
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming.runner import stage_feed

MESSAGES_PER_BATCH = 50_000
_SPLITS_PER_BATCH = 4


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Reading it requires Spark's Kafka connector on the classpath.

    If ``username`` is set, the client authenticates with SASL/PLAIN over TLS. The password is read from
    the environment variable named by ``secret_variable`` when the stream is opened. It is never stored
    on this object, so printing or logging the configuration cannot leak it.
    """

    bootstrap_servers: str
    name: str = "orders"
    username: str | None = None
    secret_variable: str = "TIFFIN_TOPIC_SECRET"
    login_module: str = "org.apache.kafka.common.security.plain.PlainLoginModule"
    request_timeout_seconds: int = 60
    session_timeout_seconds: int = 30
    messages_per_batch: int | None = MESSAGES_PER_BATCH
    start_at: str = "earliest"
    skip_expired: bool = True
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source. Note that they include the password."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            **self._login(),
            "kafka.request.timeout.ms": str(self.request_timeout_seconds * 1000),
            "kafka.session.timeout.ms": str(self.session_timeout_seconds * 1000),
            "failOnDataLoss": str(not self.skip_expired).lower(),
            "startingOffsets": self.start_at,
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options | dict(self.extra_options)

    def open(self, lake: Lakehouse) -> Feed:
        messages_df = lake.spark.readStream.load(format="kafka", **self.options())
        return Feed(
            f"kafka_{self.name}",
            messages_df.withColumnRenamed("timestampType", "timestamptype"),
        )

    def _login(self) -> dict[str, str]:
        if self.username is None:
            return {}
        secret = os.environ.get(self.secret_variable)
        if not secret:
            raise ValueError(
                f"Put the topic's password into the environment variable {self.secret_variable}."
            )
        credentials = f"username={_quote_jaas_string(self.username)} password={_quote_jaas_string(secret)}"
        return {
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.jaas.config": f"{self.login_module} required {credentials};",
        }


@dataclass(frozen=True)
class FileTopic:
    """A topic whose messages arrive as Parquet files with the Kafka source schema.

    Spark's micro-batches read whole files, which can be any size. To enforce ``messages_per_batch``,
    files added since the last run are first split into small staging files alongside the
    lakehouse's checkpoints. Without that limit, staging is skipped and batch size scales with the cluster,
    which suits a large backlog. A lakehouse must not switch between the two modes.
    """

    path: str
    name: str = "orders"
    messages_per_batch: int | None = MESSAGES_PER_BATCH

    def open(self, lake: Lakehouse) -> Feed:
        source_feed = file_feed(
            lake.spark, f"files_{self.name}", self.path, schemas.ENVELOPE_SCHEMA
        )
        if not self.messages_per_batch:
            return source_feed
        files_per_batch = min(_SPLITS_PER_BATCH, self.messages_per_batch)
        staging_dir = stage_feed(
            lake,
            filter_successor_messages(lake, source_feed),
            rows_per_file=self.messages_per_batch // files_per_batch,
        )
        return file_feed(
            lake.spark,
            f"pieces_{self.name}",
            staging_dir.uri,
            schemas.ENVELOPE_SCHEMA,
            files_per_batch,
        )


def _quote_jaas_string(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
