"""List the archives in the manifests, plan their transfer, and audit the mirror against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.chunks import split_into_chunks

# Any listed file whose name contains this substring is treated as an archive.
ARCHIVE_TOKEN = "bz2"

# Archives of 3000 MB or more are transferred in 5000 MiB chunks.
MEGABYTE = 1_000_000
LARGE_BYTES = 3000 * MEGABYTE
CHUNK_BYTES = 5000 * 1024 * 1024


def is_archive() -> Column:
    return F.col("fname").contains(ARCHIVE_TOKEN)


def base_name() -> Column:
    return F.substring_index("fname", "/", -1)


def get_distinct_archives(entries: DataFrame) -> DataFrame:
    """Return one row per archive in the manifest entries, with its largest listed fsize."""
    return (
        entries.where(is_archive()).groupBy("fname").agg(F.max("fsize").alias("fsize"))
    )


def describe(archives: DataFrame, large_bytes: int = LARGE_BYTES) -> DataFrame:
    """Return each archive's year directory, base name, size in MB and transfer size class."""
    size = F.col("fsize")
    size_class = F.when(size < large_bytes, "small").when(size >= large_bytes, "large")
    return archives.select(
        "fname",
        F.get(F.split("fname", "/"), 1).alias("year"),
        base_name().alias("base_name"),
        (size / MEGABYTE).alias("size_mb"),
        size_class.alias("size_class"),
    )


def plan_chunks(
    archives: DataFrame, large_bytes: int = LARGE_BYTES, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the transfer chunks for large archives, based on their manifest sizes."""
    chunks = split_into_chunks(
        archives.where(F.col("fsize") >= large_bytes), "fsize", chunk_bytes
    )
    return chunks.select("fname", "part_num", "parts", "byte_offset", "bytes")


def audit_mirror(entries: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Return the audit status of every archive in the manifests, the mirror or both.

    `mirror_files` has each file's fname, size and lowercase md5. An archive with multiple manifest
    entries passes the checksum check if any of its listed checksums matches.
    """
    actual = mirror_files.where(is_archive()).select(
        "fname", F.col("size").alias("actual_bytes"), F.col("md5").alias("actual_md5")
    )
    expected = (
        entries.where(is_archive())
        .groupBy("fname", "md5")
        .agg(F.max("fsize").alias("fsize"))
    )
    comparison = (
        expected.withColumn("listed", F.lit(True))
        .join(actual, "fname", "full")
        .groupBy("fname")
        .agg(
            F.max("fsize").alias("listed_bytes"),
            F.max("actual_bytes").alias("actual_bytes"),
            F.bool_or("listed").alias("listed"),
            F.bool_or(F.col("md5") == F.col("actual_md5")).alias("digest_fits"),
        )
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("actual_bytes").isNull(), "missing")
        .when(F.col("listed_bytes") != F.col("actual_bytes"), "size_mismatch")
        .when(F.col("digest_fits").isNull(), "unverified")
        .when(~F.col("digest_fits"), "digest_mismatch")
        .otherwise("ok")
    )
    return comparison.select(
        "fname", "listed_bytes", "actual_bytes", status.alias("status")
    )
