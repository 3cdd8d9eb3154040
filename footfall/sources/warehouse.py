"""Catalog tables stored under a single warehouse directory and queryable with SQL."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.text import sql_literal
from footfall.sources.storage import Location

# Options for headerless CSV that round-trips every value unchanged.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Warehouse:
    """A catalog database that stores each table at `<folder>/<name>`.

    Tables are external, so their files outlive an in-memory catalog. The database name defaults
    to one derived from a hash of the folder URI, so each folder gets its own database.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder).uri
        folder_hash = hashlib.sha256(self.folder.encode()).hexdigest()[:12]
        self.database = database or f"footfall_{folder_hash}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_literal(self.folder)}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a Parquet table with `df` and return the table."""
        Location(self.spark, self.path(name)).check_replaceable()
        df.write.saveAsTable(
            self.full_name(name), "parquet", "overwrite", path=self.path(name)
        )
        return self.table(name)

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table if it does not exist, and return the table.

        Completed output from an earlier session is reused; a partial write is overwritten.
        """
        if self.spark.catalog.tableExists(self.full_name(name)):
            return self.table(name)
        if Location(self.spark, f"{self.path(name)}/_SUCCESS").exists():
            return self.spark.catalog.createTable(
                self.full_name(name), self.path(name), "parquet"
            )
        return self.replace(name, df)

    def export_csv(self, name: str, df: DataFrame, schema: str) -> DataFrame:
        """Create a CSV table if needed, overwrite it with `df` cast to its schema and return it."""
        Location(self.spark, self.path(name)).check_replaceable()
        options = ", ".join(
            f"{key} {sql_literal(value)}" for key, value in CSV_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({schema}) "
            f"USING csv OPTIONS ({options}) LOCATION {sql_literal(self.path(name))}"
        )
        df.write.insertInto(self.full_name(name), overwrite=True)
        return self.table(name)

    @contextmanager
    def cached(self, name: str) -> Iterator[DataFrame]:
        """Cache a table for the duration of a `with` block, spilling to disk if needed."""
        self.spark.catalog.cacheTable(self.full_name(name))
        try:
            yield self.table(name)
        finally:
            self.spark.catalog.uncacheTable(self.full_name(name))
