"""Archive jobs that run against a snapshot directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.archives import ingest, inventory
from footfall.plans.archives.transfer import ArchiveTransfer
from footfall.session import side_by_side
from footfall.sources.listing import list_files
from footfall.sources.manifests import parse_manifests, read_manifests
from footfall.sources.snapshot import Snapshot


def _read_manifest_entries(snapshot: Snapshot) -> DataFrame:
    return parse_manifests(snapshot.table("manifests"), "xml_text")


def _get_source_folders(snapshot: Snapshot) -> list[str]:
    """Unpack the manifests and the mirror concurrently and return their directories."""
    return side_by_side(
        snapshot.spark, snapshot.unpack_manifests, snapshot.unpack_mirror
    )


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and size of every manifest entry."""
    manifest_dir = Snapshot(spark, folder).unpack_manifests()
    return read_manifests(spark, manifest_dir).select("fname", "fsize")


def archive_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct archives listed in the manifests."""
    return inventory.get_distinct_archives(
        _read_manifest_entries(Snapshot(spark, folder))
    )


def archive_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed archive's year, size and transfer size class (small or large)."""
    return inventory.describe(archive_filter(spark, folder))


def archive_chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned transfer chunks for every large archive."""
    return inventory.plan_chunks(archive_filter(spark, folder))


def archive_mirror_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archive exists on the mirror and matches the manifests."""
    snapshot = Snapshot(spark, folder)
    return ingest.audit_mirror_folder(
        _read_manifest_entries(snapshot), snapshot.unpack_mirror()
    )


def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in the mirror directory with their sizes."""
    return list_files(spark, Snapshot(spark, folder).unpack_mirror())


def archive_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the archives to the landing directory and return each one's transfer status."""
    snapshot = Snapshot(spark, folder)
    manifest_dir, mirror_dir = _get_source_folders(snapshot)
    archives = inventory.get_distinct_archives(read_manifests(spark, manifest_dir))
    transfer = ArchiveTransfer(spark, mirror_dir, snapshot.work_path("landing"))
    status = transfer.run(archives, snapshot.work_path("transfer_status"))
    return status.select("fname", "dst_path", "status", "bytes", "sha256")


def archive_transfer_chunked(
    spark: SparkSession, folder: str, chunk_bytes: int = 1024
) -> DataFrame:
    """Transfer every archive in chunks and return per-chunk checksums of the copied files."""
    snapshot = Snapshot(spark, folder)
    manifest_dir, mirror_dir = _get_source_folders(snapshot)
    archives = inventory.get_distinct_archives(read_manifests(spark, manifest_dir))
    landing_dir = snapshot.work_path("landing")
    transfer = ArchiveTransfer(
        spark, mirror_dir, landing_dir, large_bytes=0, chunk_bytes=chunk_bytes
    )
    return transfer.chunk_digests(
        transfer.run(archives, snapshot.work_path("transfer_status"))
    )


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all listed archives, print storage sizes, and return the year-partitioned comments."""
    snapshot = Snapshot(spark, folder)
    result = ingest.ingest(
        spark, *_get_source_folders(snapshot), snapshot.work_path("load")
    )
    print(result)
    return result.dataset.read()


def archive_ingest_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all fields and return each record's non-null field names, their types and its JSON."""
    snapshot = Snapshot(spark, folder)
    output = snapshot.work_path("load")
    result = ingest.ingest(
        spark, *_get_source_folders(snapshot), output, all_fields=True
    )
    schema = result.inferred

    def label_non_null_fields(labels: list[str]) -> Column:
        pairs = zip(schema.columns(), labels)
        return F.array_compact(
            F.array(*(F.when(col.isNotNull(), label) for col, label in pairs))
        )

    type_names = [
        field.dataType.simpleString().partition("<")[0] for field in schema.written
    ]
    return result.dataset.read().select(
        (
            F.col("id")
            if "id" in schema.stored.names
            else F.lit(None).cast("string").alias("id")
        ),
        "year",
        label_non_null_fields(schema.written.names).alias("fields"),
        label_non_null_fields(type_names).alias("types"),
        schema.to_json().alias("record"),
    )


def storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the size of the mirror's archives before and after conversion to Parquet."""
    snapshot = Snapshot(spark, folder)
    archives = snapshot.table("archive_files").where(inventory.is_archive())
    raw_dir = snapshot.unpack_files("raw", archives)
    return ingest.measure_conversion_footprint(
        spark, raw_dir, snapshot.work_path("converted")
    )
