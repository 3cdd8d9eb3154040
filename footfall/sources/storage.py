"""Directory operations on any Hadoop-compatible file system available to Spark."""

import re
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# Expected contents of a Spark output directory: data files, metadata and partition directories.
_SPARK_OUTPUT = re.compile(
    r"part-.*|_SUCCESS|_temporary|_journal|\.spark-staging.*|.*\.crc|\w+=.*"
)


class Location:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as reported by Spark's file sources."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def check_replaceable(self) -> None:
        """Raise if this directory has anything but job output, so a wrong path cannot lose data."""
        unexpected = [
            name for name in self.children() if not _SPARK_OUTPUT.fullmatch(name)
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.uri} is not a job's output: it holds {unexpected[0]}"
            )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def merge_into(self, target: "Location") -> None:
        """Move this directory or resume a partial move, as object store renames are not atomic."""
        if not target.exists():
            self.move_to(target)
            return
        for name in set(self.children()) - set(target.children()):
            self._child(name).move_to(target._child(name))

    def _child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def read_text(self) -> str | None:
        """Return the contents of a small metadata file, or None if it does not exist."""
        return self.read_bytes().decode() if self.exists() else None

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A directory created by this object, and the only type of location that can be deleted.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self.make_folder()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.discard()

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


def overwrite_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Store rows in place of an earlier run's output, and return them as read back."""
    spark = df.sparkSession
    Location(spark, path).check_replaceable()
    writer = df.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)
