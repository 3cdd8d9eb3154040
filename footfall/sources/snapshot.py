"""Read a snapshot: a directory of all raw inputs as Parquet tables, one row per line or file.

Reports read these tables directly. For file-based jobs, the contents are extracted unchanged and
in parallel to a working directory on shared storage.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sizing import repartition_if_small
from footfall.operators.tasks import flat_map_rows
from footfall.session import configure, side_by_side
from footfall.sources.byte_stores import open_store
from footfall.sources.comments import COMMENT_SCHEMA
from footfall.sources.feeds import MESSAGE_SCHEMA, ROUTE_SCHEMA
from footfall.sources.scratch import Scratch, new_scratch_path
from footfall.sources.storage import Location
from footfall.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "forum_comments": COMMENT_SCHEMA,
    "comment_lines": "line_id bigint, src_file string, line string",
    "manifests": "manifest_id bigint, xml_text string",
    "archive_files": "fname string, file_bytes binary",
    "access_lines": "line_id bigint, log_file string, line string",
    "portal_lines": "line_id bigint, log_file string, line string",
    "visitor_reviews": "review_id bigint, ip1 string, agent string, judged_as string",
    "country_lines": "line string",
    "ip_ranges": "ip_start bigint, ip_end bigint, cca2 string",
    "agent_rules": "rule_id bigint, kind string, regex string, family_name string",
    "feed_messages": MESSAGE_SCHEMA,
    "feed_routes": ROUTE_SCHEMA,
    "orders": "o_orderkey bigint, o_orderstatus string",
}


class Snapshot:
    """The input tables at `<folder>/<name>.parquet`, plus scratch space for a single run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def lines(self, name: str) -> DataFrame:
        """Read a table of numbered lines, repartitioning it if needed to parallelize parsing."""
        return repartition_if_small(self.table(name), "line_id")

    def work_path(self, name: str) -> str:
        """Return a unique output path ending in `name`, cleaned up when the application exits."""
        return f"{new_scratch_path(self.spark, 'work')}/{name}"

    @cached_property
    def warehouse(self) -> Warehouse:
        """A database for this run's named tables."""
        return Warehouse(self.spark, self.work_path("warehouse"))

    def unpack_lines(self, name: str, scratch: Scratch | None = None) -> str:
        """Write a table of lines as text files, in `scratch` if given, and return the directory."""
        folder = f"{scratch.path}/{name}" if scratch else self.work_path(name)
        self.table(name).select("line").write.text(folder)
        return folder

    def unpack_delivery(self) -> str:
        """Write the comment lines as publishers deliver them: a mix of bzip2 and plain files."""
        folder = self.work_path("delivery")
        lines = self.lines("comment_lines")
        should_compress = F.xxhash64("src_file") < 0
        bzip2_writer, plain_writer = (
            lines.where(cond).select("line").write
            for cond in (should_compress, ~should_compress)
        )
        side_by_side(
            self.spark,
            lambda: bzip2_writer.text(f"{folder}/packed", compression="bzip2"),
            lambda: plain_writer.text(f"{folder}/plain"),
        )
        return folder

    def unpack_manifests(self) -> str:
        """Write each manifest as an XML file and return the output directory."""
        files = self.table("manifests").select(
            F.format_string("manifest-%d.xml", "manifest_id").alias("fname"),
            F.col("xml_text").cast("binary").alias("file_bytes"),
        )
        return self.unpack_files("manifests", files)

    def unpack_mirror(self) -> str:
        """Write each mirrored file at its relative path and return the output directory."""
        return self.unpack_files("mirror", self.table("archive_files"))

    def unpack_files(self, name: str, files: DataFrame) -> str:
        """Write each row's `file_bytes` to `fname` in a new directory and return that directory."""
        folder = self.work_path(name)
        Location(self.spark, folder).make_folder()
        store = open_store(self.spark, folder)

        def write_file(file: dict) -> list[dict]:
            store.publish(file["fname"], [file["file_bytes"]], len(file["file_bytes"]))
            return []

        result = flat_map_rows(
            repartition_if_small(files, "fname"), write_file, "fname string"
        )
        result.write.format("noop").mode("append").save()
        return folder
