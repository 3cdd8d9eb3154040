"""Sinks for relayed messages. Each accepts rows of `topic` and UTF-8 `value`, without a key."""

import socket
import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.listing import watch_folder
from footfall.sources.storage import Location
from footfall.streaming import jobs

CONNECT_TIMEOUT_SECONDS = 5


class SinkUnavailable(Exception):
    """A sink cannot be opened."""


class SinkTemporarilyUnavailable(SinkUnavailable, ConnectionError):
    """A sink cannot be opened now, but may be later."""


class Sink(Protocol):
    def start(
        self, records: DataFrame, checkpoint_dir: str, trigger_interval: str | None
    ) -> StreamingQuery:
        """Start writing records to the sink, or raise `SinkUnavailable`."""


@dataclass(frozen=True)
class FolderSink:
    """Exactly-once Parquet sink, partitioned by the `label` column (`topic` by default).

    `extras` maps the names of additional columns to store to their SQL types.
    """

    root: str
    label: str = "topic"
    extras: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, records: DataFrame, checkpoint_dir: str, trigger_interval: str | None
    ) -> StreamingQuery:
        try:
            Location(records.sparkSession, self.root).make_folder()
        except (OSError, Py4JJavaError) as error:
            raise SinkTemporarilyUnavailable(
                f"cannot create the folder {self.root}"
            ) from error
        output_df = records.select(self.label, *self.extras, "value")
        writer = output_df.writeStream.format("parquet").partitionBy(self.label)
        return jobs.start(
            writer.option("path", self.root), checkpoint_dir, trigger_interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records written so far, with `value` decoded as a string."""
        columns = {self.label: "string", **self.extras, "value": "binary"}
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
        records = spark.read.schema(schema).parquet(self.root).select(*columns)
        return records.withColumn("value", F.col("value").cast("string"))

    def subscribe(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """Stream records from `topics`, starting with the earliest."""
        reader = watch_folder(spark).option("recursiveFileLookup", False)
        records = reader.schema(f"value binary, {self.label} string").parquet(self.root)
        return records.where(F.col(self.label).isin(*topics))


@dataclass(frozen=True)
class KafkaSink:
    """At-least-once Kafka sink. `servers` lists the brokers as "host:port,host:port".

    The `connector` data source must be on the classpath. `options` are passed to it unchanged.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def start(
        self, records: DataFrame, checkpoint_dir: str, trigger_interval: str | None
    ) -> StreamingQuery:
        if not self.is_reachable():
            raise SinkTemporarilyUnavailable(f"no broker answers at {self.servers}")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        writer = records.select("topic", "value").writeStream.format(self.connector)
        try:
            return jobs.start(
                writer.options(**options), checkpoint_dir, trigger_interval
            )
        except AnalysisException as error:
            raise SinkUnavailable(f"cannot write to Kafka: {error}") from error

    def subscribe(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """Stream records from `topics`, starting at the earliest offsets."""
        subscribe_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            **subscribe_options,
            **self.options,
        }
        return spark.readStream.load(format=self.connector, **options).select(
            "topic", "value"
        )

    def is_reachable(self) -> bool:
        """Check if any broker is reachable. The connector only checks on the first message."""
        return any(map(_is_reachable, self.servers.split(",")))


@dataclass(frozen=True)
class ConsoleSink:
    """Sink that prints each message's channel and value to stdout, separated by a tab."""

    def start(
        self, records: DataFrame, checkpoint_dir: str, trigger_interval: str | None
    ) -> StreamingQuery:
        return jobs.start(
            records.writeStream.foreachBatch(self._print),
            checkpoint_dir,
            trigger_interval,
        )

    def _print(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Print a micro-batch one partition at a time, so it need not fit in driver memory."""
        messages = batch_df.select("channel", F.col("value").cast("string"))
        for channel, value in messages.toLocalIterator():
            print(channel, value, sep="\t")
        sys.stdout.flush()


def _is_reachable(server: str) -> bool:
    host, _, port = server.strip().rpartition(":")
    try:
        socket.create_connection((host, int(port)), CONNECT_TIMEOUT_SECONDS).close()
    except (OSError, ValueError):
        return False
    return True
