"""The comment dataset, partitioned by year so that jobs read only the years they need."""

from calendar import timegm
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from footfall.functions.times import parse_epoch_seconds, utc_year
from footfall.operators.joins import broadcast_if_small
from footfall.operators.ranking import top_n_per_group
from footfall.sources.comments import COMMENT_SCHEMA
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import Scratch, materialize

YEAR_FIELD = StructField("year", IntegerType())

# Converted deliveries are retained indefinitely and rarely rewritten, so favor size over speed.
ARCHIVE_COMPRESSION = "gzip"

# Maximum size, in 64-bit words, of the duplicate-id bitmap that is broadcast to the executors.
BITMAP_WORDS = 1 << 20

VIEW_PREFIX = "comments"
ALL_YEARS_VIEW = f"{VIEW_PREFIX}_all"


def created_seconds() -> Column:
    """Return a comment's creation time in epoch seconds, or null if created_utc is invalid."""
    return parse_epoch_seconds(F.col("created_utc").cast("string"))


def with_year(comments: DataFrame) -> DataFrame:
    """Add each comment's UTC `year`, which is null for a comment without a valid timestamp."""
    return comments.withColumn("year", utc_year(created_seconds()))


def filter_by_years(comments: DataFrame, *years: int) -> DataFrame:
    """Filter comments that are not partitioned by year to `years`, and add the `year` column.

    Since 2001, epoch seconds have had ten digits, so their string and numeric order match. For
    those years, a range filter on created_utc is also applied to enable predicate pushdown.
    """
    start, end = (
        str(timegm((year, 1, 1, 0, 0, 0))) for year in (min(years), max(years) + 1)
    )
    if start.isdigit() and len(start) == len(end) == 10:
        comments = comments.where(F.col("created_utc").between(start, end))
    return with_year(comments).where(F.col("year").isin(*years))


def get_latest_versions(comments: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate comments by id, keeping the most recently retrieved version.

    Each task shuffles only one row per id, so a heavily duplicated comment does not cause skew.
    Columns that are unused downstream are neither read nor shuffled.
    """
    newest_first = [F.desc(name) for name in ("retrieved_on", *tie_breakers)]
    return top_n_per_group(comments, ["id"], newest_first, 1).drop("position")


def get_latest_stored_versions(comments: DataFrame) -> DataFrame:
    """Apply `get_latest_versions` to a stored table without shuffling full rows for unique ids.

    An id-only scan builds a bitmap of duplicate ids, and rows whose bit is unset skip the shuffle.
    A hash collision can cause a unique id to be shuffled too, which does not affect the result.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64("id"), 6), BITMAP_WORDS).alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(id) & 63))")
    duplicate_ids = comments.groupBy("id").count().where("count > 1")
    bitmap = materialize(
        duplicate_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_marks"))
    )
    joined = comments.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_bit_set = F.coalesce("_marks", F.lit(0)).bitwiseAND(bit_mask) != 0
    unique_rows, possible_duplicates = (
        joined.where(cond).drop("_word", "_marks") for cond in (~is_bit_set, is_bit_set)
    )
    return unique_rows.unionByName(get_latest_versions(possible_duplicates))


def open_dataset(
    spark: SparkSession, root: str, compression: str = "snappy"
) -> PartitionedTable:
    """Open the dataset at `root`. Columns outside the default schema are preserved on rewrite."""
    default_schema = StructType([*COMMENT_SCHEMA, YEAR_FIELD])
    dataset = PartitionedTable(spark, root, default_schema, "year", compression)
    if not dataset.partitions():
        return dataset
    stored_schema = spark.read.parquet(root).drop("year").schema
    return replace(dataset, schema=StructType([*stored_schema, YEAR_FIELD]))


def write_by_year(
    comments: DataFrame, root: str, compression: str = "snappy"
) -> PartitionedTable:
    """Overwrite the dataset at `root` with `comments`, including those with a null year.

    The `year` column is derived if it is missing.
    There are few years and an input split rarely spans more than one, so nothing is shuffled. If
    splits do mix years, use `PartitionedTable.compact` to merge the small files afterwards.
    """
    comments_with_year = comments if "year" in comments.columns else with_year(comments)
    dataset = PartitionedTable(
        comments.sparkSession, root, comments_with_year.schema, "year", compression
    )
    dataset.overwrite(comments_with_year)
    return dataset


def register_year_views(
    dataset: PartitionedTable, prefix: str = VIEW_PREFIX
) -> dict[str, int | None]:
    """Register `<prefix>_all` and a `<prefix>_<year>` per stored year; return each view's year.

    Every view keeps the year column, and a yearly view reads only its own partition.
    """
    all_years_view = f"{prefix}_all"
    dataset.read().createOrReplaceTempView(all_years_view)
    views = {
        f"{prefix}_{year}": int(year)
        for year in dataset.partitions()
        if year is not None
    }
    for view, year in views.items():
        dataset.spark.table(all_years_view).where(
            f"year = {year}"
        ).createOrReplaceTempView(view)
    return views | {all_years_view: None}


def select_year(
    spark: SparkSession, year: int, view: str = ALL_YEARS_VIEW
) -> DataFrame:
    """Select one year's comments from `view` using parameterized SQL."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:view) WHERE year = :year",
        {"view": view, "year": year},
    )


def upsert(dataset: PartitionedTable, records: DataFrame) -> DataFrame:
    """Upsert a delivery into the dataset, and return the id and action of each change.

    The entire row with the latest retrieved_on is kept, with nulls treated as oldest. Ties prefer
    the stored row, then the incoming record with the highest line_id, so the upsert is idempotent.
    An update replaces all stored rows with the same id. Existing ids are found with a single
    column-pruned scan, and only the year partitions that gain or lose a row are rewritten.
    """
    dataset.recover()
    is_newer = F.coalesce(
        F.col("retrieved_on") > F.col("stored_on"), F.isnotnull("retrieved_on")
    )
    with Scratch(dataset.spark, "upsert") as scratch:
        incoming = scratch.table(
            get_latest_versions(records, "line_id").select(*COMMENT_SCHEMA.names)
        )
        existing = lookup_stored_versions(dataset.read(), incoming).withColumn(
            "action", F.lit("updated")
        )
        changes = materialize(
            with_year(incoming)
            .join(existing, "id", "left")
            .where(F.isnull("action") | is_newer)
            .fillna("inserted", "action")
        )

    stored_years = changes.select(F.explode("stored_years").alias("year"))
    if affected_years := dataset.partitions_of(
        changes.select("year").union(stored_years)
    ):
        updated_ids = broadcast_if_small(
            changes.where("action = 'updated'").select("id")
        )
        unchanged = dataset.read(affected_years).join(updated_ids, "id", "left_anti")
        dataset.rewrite(
            affected_years,
            unchanged.unionByName(dataset.gathered(dataset.conformed(changes))),
        )
    return changes.select("id", "action")


def lookup_stored_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest stored retrieved_on and all stored years for each matching incoming id."""
    matched = stored.join(broadcast_if_small(incoming.select("id")), "id", "left_semi")
    # Wrap the year in a struct so that collect_set does not drop nulls.
    years = F.collect_set(F.struct("year"))["year"].alias("stored_years")
    return matched.groupBy("id").agg(F.max("retrieved_on").alias("stored_on"), years)


def backfill_year(dataset: PartitionedTable, records: DataFrame, year: int) -> None:
    """Overwrite only the `year` partition with that year's records, even if there are none."""
    year_records = with_year(records).where(F.col("year") == year)
    dataset.rewrite([str(year)], dataset.gathered(year_records))


def compute_yearly_totals(comments: DataFrame) -> DataFrame:
    """Compute control totals per year, for reconciling a dataset before and after a load."""
    return comments.groupBy("year").agg(
        F.count("*").alias("num_comments"),
        F.count_distinct("id").alias("distinct_ids"),
        F.try_sum("score").alias("score_sum"),
    )
