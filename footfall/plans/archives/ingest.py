"""End-to-end ingestion of a published comment archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.archives import inventory
from footfall.plans.archives.transfer import ArchiveTransfer
from footfall.plans.comments.dataset import (
    ARCHIVE_COMPRESSION,
    register_year_views,
    write_by_year,
)
from footfall.plans.comments.deliveries import convert_to_parquet, parse_full_records
from footfall.session import side_by_side
from footfall.sources.archives import unpack
from footfall.sources.comments import parse_records
from footfall.sources.json_objects import ObjectSchema
from footfall.sources.listing import digest_files, list_files, table_files, total_size
from footfall.sources.manifests import read_manifests
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import materialize
from footfall.sources.storage import overwrite_parquet


@dataclass(frozen=True)
class IngestResult:
    """Outputs of an ingestion run. `inferred` holds the inferred schema if all fields were kept."""

    dataset: PartitionedTable
    inferred: ObjectSchema | None
    status: DataFrame
    views: list[str]
    landing_bytes: int
    parquet_bytes: int

    def __str__(self) -> str:
        return f"{self.landing_bytes} bytes landed and became {self.parquet_bytes} bytes of Parquet"


def audit_mirror_folder(entries: DataFrame, mirror_dir: str) -> DataFrame:
    """Validate the files in a mirror directory against the manifest entries."""
    mirror_files = digest_files(entries.sparkSession, mirror_dir).withColumnRenamed(
        "path", "fname"
    )
    return inventory.audit_mirror(entries, mirror_files)


def ingest(
    spark: SparkSession,
    manifests: str,
    mirror_dir: str,
    output: str,
    all_fields: bool = False,
) -> IngestResult:
    """Copy the listed archives, write them as gzip Parquet partitioned by year, and register views.

    Writes landing, transfer_status, status and comments under `output`. An archive's status is
    "loaded", "damaged" if its copy cannot be fully decompressed, or the reason it was not copied.
    Reruns are idempotent: they fetch only missing data and overwrite the dataset.
    Records keep only the comment columns, or every source field if `all_fields` is set.
    """
    landing_dir = f"{output}/landing"
    listed_archives = inventory.get_distinct_archives(read_manifests(spark, manifests))
    transfers = ArchiveTransfer(spark, mirror_dir, landing_dir).run(
        listed_archives, f"{output}/transfer_status"
    )
    archives = transfers.withColumns(
        {"path": inventory.base_name(), "size": F.col("bytes")}
    )
    unpacked = unpack(spark, landing_dir, only=archives.where("status = 'copied'"))

    if all_fields:
        records, inferred_schema = parse_full_records(unpacked.lines)
    else:
        records, inferred_schema = parse_records(unpacked.lines), None
    dataset, status, landing_bytes = side_by_side(
        spark,
        lambda: write_by_year(records, f"{output}/comments", ARCHIVE_COMPRESSION),
        lambda: overwrite_parquet(
            _build_ingest_status(archives, unpacked.damaged), f"{output}/status"
        ),
        lambda: total_size(list_files(spark, landing_dir)),
    )
    views = list(register_year_views(dataset))
    parquet_bytes = total_size(table_files(spark, dataset.root))
    return IngestResult(
        dataset, inferred_schema, status, views, landing_bytes, parquet_bytes
    )


def _build_ingest_status(archives: DataFrame, corrupt_files: DataFrame) -> DataFrame:
    joined = archives.join(
        corrupt_files.withColumn("fault", F.lit("damaged")), "path", "left"
    )
    status = F.expr("IF(status = 'copied', coalesce(fault, 'loaded'), status)").alias(
        "status"
    )
    return joined.select("fname", status, "bytes", "sha256", "error")


def measure_conversion_footprint(
    spark: SparkSession, raw_dir: str, target_dir: str
) -> DataFrame:
    """Convert a directory of archives to gzip Parquet and return a one-row size comparison."""
    raw_files = materialize(list_files(spark, raw_dir))
    records = convert_to_parquet(unpack(spark, raw_dir, raw_files).lines, target_dir)
    total_bytes = F.coalesce(F.sum("size"), F.lit(0))
    return (
        raw_files.agg(F.count("*").alias("raw_files"), total_bytes.alias("raw_bytes"))
        .withColumn("records", records.agg(F.count("*")).scalar())
        .withColumn(
            "parquet_bytes", table_files(spark, target_dir).agg(total_bytes).scalar()
        )
        .withColumn("size_ratio", F.try_divide("parquet_bytes", "raw_bytes"))
    )
