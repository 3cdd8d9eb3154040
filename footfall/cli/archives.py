"""Commands for published archives."""

from pyspark.sql import SparkSession

from footfall.cli.commands import ALL_FIELDS_OPTION, Argument, command, show
from footfall.plans.archives import ingest as loading
from footfall.plans.archives import inventory
from footfall.plans.archives.transfer import ArchiveTransfer
from footfall.sources.manifests import read_manifests
from footfall.sources.storage import overwrite_parquet

MANIFESTS = Argument("manifests", "folder of XML manifests, or the URL of one")
MIRROR = Argument("mirror", "folder or URL that the listed names are relative to")
STATUS = Argument("status", "folder for a status row per archive")


@command(
    MANIFESTS,
    MIRROR,
    Argument("output", "folder for landing, transfer_status, status and comments"),
    ALL_FIELDS_OPTION,
)
def ingest(
    spark: SparkSession, manifests: str, mirror: str, output: str, all_fields: bool
) -> None:
    """Copy the archives in the manifests and write their comments to year-partitioned Parquet."""
    result = loading.ingest(spark, manifests, mirror, output, all_fields)
    show({"archives": result.status.groupBy("status").count()})
    print(result)


@command(
    MANIFESTS,
    MIRROR,
    Argument("landing", "folder for the copies"),
    STATUS,
    Argument(
        "--large-bytes",
        "copy in chunks from here",
        type=int,
        default=inventory.LARGE_BYTES,
    ),
    Argument(
        "--chunk-bytes", "size of a chunk", type=int, default=inventory.CHUNK_BYTES
    ),
)
def transfer(
    spark: SparkSession,
    manifests: str,
    mirror: str,
    landing: str,
    status: str,
    **sizes: int
) -> None:
    """Copy the listed archives to a landing directory, or resume an interrupted transfer."""
    archives_df = inventory.get_distinct_archives(read_manifests(spark, manifests))
    status_df = ArchiveTransfer(spark, mirror, landing, **sizes).run(
        archives_df, status
    )
    show({"archives": status_df.groupBy("action").count()})


@command(
    MANIFESTS,
    Argument("mirror", "folder that the listed names are relative to"),
    STATUS,
)
def audit_mirror(spark: SparkSession, manifests: str, mirror: str, status: str) -> None:
    """Audit a mirror for missing, unlisted, truncated and modified archives."""
    audit_df = loading.audit_mirror_folder(read_manifests(spark, manifests), mirror)
    show({"archives": overwrite_parquet(audit_df, status).groupBy("status").count()})
