"""A Parquet dataset partitioned by one column, with recoverable partition overwrites."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.functions.text import quoted_name
from footfall.session import cached
from footfall.sources.listing import table_files
from footfall.sources.storage import Location, ManagedFolder, overwrite_parquet

# Spark's directory name for a null partition value.
NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# A partition is worth compacting if it has more than one file per this many bytes.
MIN_FILE_BYTES = 16 << 20

Partition = str | None


@dataclass(frozen=True)
class _JournalEntry:
    """A rewrite's fully written staging subdirectory (`staged`) and the partitions it changes."""

    step: str | None
    staged: str
    outgoing: list[Partition]
    incoming: list[Partition]


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table under `root`, with Hive-style `<column>=<value>` partitions.

    The partition column holds numbers or dates. A partition is identified by its value as a
    string, or None. Concurrent writers are not supported.

    A rewrite deletes only partitions written by this instance. Those from earlier runs are moved to
    `_journal/superseded`, which is never read; their retention is up to the table owner.
    """

    spark: SparkSession
    root: str
    schema: StructType
    column: str
    compression: str = "snappy"
    _own: set[Partition] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def partitions(self) -> list[Partition]:
        """List the partitions that exist in storage, ignoring marker files."""
        return self._values(Location(self.spark, self.root).children())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        values = (
            df.select(self.column).distinct().select(F.col(self.column).cast("string"))
        )
        return {value for (value,) in values.collect()}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        if partitions is None:
            paths = [self.root] if self.partitions() else []
        else:
            paths = [
                self._folder(value)
                for value in set(partitions) & set(self.partitions())
            ]
        if not paths:
            return self.conformed(self.spark.range(1).drop("id")).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return self.conformed(reader.parquet(*paths))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which must not read from this table."""
        self._write(df, self.root)
        self._own.update(self.partitions())

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_types = {
            input_field.name: input_field.dataType for input_field in df.schema
        }

        def conform_column(target: StructField) -> Column | str:
            quoted = quoted_name(target.name)
            if input_types.get(target.name) == target.dataType:
                return quoted
            value = F.col(quoted) if target.name in input_types else F.lit(None)
            return value.cast(target.dataType).alias(target.name)

        return df.select(*map(conform_column, self.schema))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files while splitting skewed partitions.

        Without this, a write needs no shuffle, but each task writes a file to every partition it
        has rows for.
        """
        return df.hint("rebalance", self.column)

    def rewrite(
        self, partitions: Iterable[Partition], df: DataFrame, step: str | None = None
    ) -> None:
        """Overwrite `partitions`, and any other partitions present in `df`, with `df`.

        `df` may read from this table. It is written once to a staging directory, and the change is
        journaled before any rename so that `recover` can complete an interrupted run.
        """
        if Location(self.spark, f"{self.root}/_spark_metadata").exists():
            raise ValueError(
                f"{self.root} belongs to a stream, whose readers would miss a change"
            )
        self.recover()
        staging_dir = f"_journal/staged-{uuid.uuid4().hex}"
        staging = ManagedFolder(self.spark, f"{self.root}/{staging_dir}")
        try:
            self._write(df, staging.uri)
        except Exception:
            staging.discard()
            raise
        existing = set(self.partitions())
        staged = set(self._at(staging_dir).partitions())
        entry = _JournalEntry(
            step, staging_dir, list(existing & staged.union(partitions)), list(staged)
        )
        self._journal("begun").write_text(json.dumps(asdict(entry)))
        self._publish(entry)
        self._own.update(staged)
        staging.discard()

    def recover(self) -> str | None:
        """Complete any interrupted `rewrite` and return the step ID of the latest rewrite.

        Call this before computing an update from the table's existing rows.
        """
        try:
            entry = _JournalEntry(
                **json.loads(self._journal("begun").read_text() or "")
            )
        except json.JSONDecodeError:
            return None
        if self._journal("finished").read_text() != entry.staged:
            self._publish(entry)
        return entry.step

    def fold_in(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: str,
    ) -> None:
        """Overwrite the partitions present in `df` with `merge_fn(existing rows, df)`.

        Replaying the latest step is a no-op, so using the micro-batch ID as `step` gives a
        streaming query exactly-once semantics.
        """
        if self.recover() == step:
            return
        if not self.partitions():
            self.rewrite([], self.gathered(merge_fn(self.read([]), df)), step)
            return
        with cached(df):
            if affected := self.partitions_of(df):
                self.rewrite(
                    affected, self.gathered(merge_fn(self.read(affected), df)), step
                )

    def compact(self, min_file_bytes: int = MIN_FILE_BYTES) -> set[Partition]:
        """Compact the partitions that have too many small files and return their values."""
        latest_step = self.recover()
        folder = F.substring_index("path", "/", 1).alias("folder")
        fragmented = (
            table_files(self.spark, self.root)
            .groupBy(folder)
            .agg(
                ((F.count("*") - 1) * min_file_bytes > F.sum("size")).alias("scattered")
            )
            .where("scattered")
        )
        to_compact = set(self._values(row.folder for row in fragmented.collect()))
        if to_compact:
            self.rewrite(to_compact, self.gathered(self.read(to_compact)), latest_step)
        return to_compact

    def _publish(self, entry: _JournalEntry) -> None:
        """Move the replaced partitions out, then move the staged ones in. Idempotent."""
        if self._journal("cleared").read_text() != entry.staged:
            attempt_id = uuid.uuid4().hex
            for value in set(entry.outgoing) & set(self.partitions()):
                parent = entry.staged if value in self._own else "_journal/superseded"
                backup = self._at(f"{parent}/{attempt_id}")
                Location(self.spark, backup.root).make_folder()
                self._place(value).move_to(backup._place(value))
            self._journal("cleared").write_text(entry.staged)
        for value in entry.incoming:
            self._at(entry.staged)._place(value).merge_into(self._place(value))
        self._journal("finished").write_text(entry.staged)

    def _write(self, df: DataFrame, path: str) -> None:
        overwrite_parquet(
            self.conformed(df), path, self.column, compression=self.compression
        )

    def _at(self, subfolder: str) -> "PartitionedTable":
        return replace(self, root=f"{self.root}/{subfolder}")

    def _journal(self, name: str) -> Location:
        return Location(self.spark, f"{self.root}/_journal/{name}")

    def _place(self, value: Partition) -> Location:
        return Location(self.spark, self._folder(value))

    def _folder(self, value: Partition) -> str:
        return f"{self.root}/{self.column}={NULL_PARTITION_FOLDER if value is None else value}"

    def _values(self, folder_names: Iterable[str]) -> list[Partition]:
        prefix = f"{self.column}="
        values = [
            name.removeprefix(prefix)
            for name in folder_names
            if name.startswith(prefix)
        ]
        return [None if value == NULL_PARTITION_FOLDER else value for value in values]
