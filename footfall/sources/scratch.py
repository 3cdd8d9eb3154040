"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall.session import create_isolated_session
from footfall.sources.storage import Location, ManagedFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def validate_shared_folder(spark: SparkSession, folder: str) -> None:
    """Write a probe file from the driver and raise unless one task per core can read it."""
    probe = Location(spark, f"{folder}/probe")
    line = "shared\n"
    num_tasks = spark.sparkContext.defaultParallelism
    probe.write_text(line * num_tasks)
    probe_session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": len(line)}
    )
    if (
        probe_session.read.option("ignoreMissingFiles", True).text(probe.uri).count()
        < num_tasks
    ):
        raise RuntimeError(
            f"spark.checkpoint.dir is not shared: some executors lack {folder}"
        )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _application_folder(parent: str) -> str:
    spark = SparkSession.active()
    path = f"{parent.rstrip('/')}/footfall-{uuid.uuid4().hex}"
    folder = ManagedFolder(spark, path)
    folder.discard_at_exit()
    if folder.uri.startswith("file:") and not _is_local(spark):
        validate_shared_folder(spark, path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


class Scratch(ManagedFolder):
    """A new temporary directory on shared storage, deleted no later than application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_scratch_path(spark, label)
        super().__init__(spark, self.path)

    def table(
        self, rows: DataFrame, session: SparkSession | None = None, **options
    ) -> DataFrame:
        """Write `rows` here and read them back, using `session` if given, to truncate lineage."""
        return _write_and_read_back(
            rows, f"{self.path}/table-{uuid.uuid4().hex}", session, **options
        )


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Compute `rows` once and keep the result on shared storage until the application exits."""
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, "table"), **options
    )


def _write_and_read_back(
    rows: DataFrame, path: str, session: SparkSession | None = None, **options
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)
