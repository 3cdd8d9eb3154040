"""Read XML manifests, which list published files with their sizes and checksums."""

from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.tasks import flat_map_rows
from footfall.sources.byte_stores import download, is_web_url
from footfall.sources.listing import scan_files


def read_manifests(
    spark: SparkSession, location: str, entry_tag: str = "file"
) -> DataFrame:
    """Read manifest entries from a directory or a single URL; see `parse_manifests`."""
    if is_web_url(location):
        documents = flat_map_rows(
            spark.range(1),
            lambda _: [{"content": download(location)}],
            "content binary",
        )
    else:
        documents = scan_files(spark, location)
    return parse_manifests(documents, "content", entry_tag)


def parse_manifests(
    documents: DataFrame, column: str, entry_tag: str = "file"
) -> DataFrame:
    """Return one (fname, fsize, md5) row per named entry directly under each document's root.

    Invalid sizes and blank checksums become null. A malformed document produces no rows, so that
    a partial manifest is never mistaken for a complete one. Spark's XML source would still return
    the leading entries, so each document goes through a strict parser instead.
    """

    def parse_entries(document: dict) -> Iterator[dict]:
        try:
            root = ElementTree.fromstring(document[column])
        except (ElementTree.ParseError, LookupError, ValueError):
            return
        for entry in root.iterfind(f"{entry_tag}[@name]"):
            yield {
                "fname": entry.get("name"),
                "size": entry.findtext("size", "").strip(),
                "md5": entry.findtext("md5", "").strip().lower() or None,
            }

    entries = flat_map_rows(
        documents.select(column), parse_entries, "fname string, size string, md5 string"
    )
    size = F.col("size")
    fsize = F.when(size.rlike(r"\A[0-9]{1,18}\z"), size.try_cast("bigint"))
    return entries.select("fname", fsize.alias("fsize"), "md5")
