"""Commands that load, maintain and analyze the comment dataset."""

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.commands import (
    ALL_FIELDS_OPTION,
    STREAMING_OPTIONS,
    WAREHOUSE_ARGUMENTS,
    Argument,
    command,
    print_preview,
    show,
)
from footfall.plans.comments import dataset, deliveries, reports
from footfall.plans.comments.dataset import ARCHIVE_COMPRESSION
from footfall.plans.community.analyses import ANALYSES
from footfall.plans.community.topics import TopicModel, TopicSettings, build_corpus
from footfall.sources.archives import unpack
from footfall.sources.comments import parse_records
from footfall.sources.lines import read_numbered_lines
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.storage import overwrite_parquet
from footfall.sources.warehouse import Warehouse
from footfall.streaming.comments import LabelledComments, start_ingest
from footfall.streaming.jobs import run_with_restarts

DELIVERY = Argument("delivery", "folder of plain and bzip2 JSON-lines files")
COMMENTS = Argument("comments", "root folder of the Parquet dataset")
UNIQUE = Argument(
    "--unique", "promise that no id repeats, to save a shuffle", action="store_true"
)


def _open_existing_dataset(spark: SparkSession, root: str) -> PartitionedTable:
    table = dataset.open_dataset(spark, root, ARCHIVE_COMPRESSION)
    if not table.partitions():
        raise SystemExit(f"no comments are stored by year at {root}")
    return table


def _read_intact_lines(spark: SparkSession, delivery: str) -> DataFrame:
    unpacked = unpack(spark, delivery)
    if not unpacked.damaged.isEmpty():
        show({"damaged files that are left out": unpacked.damaged})
    return unpacked.lines


def _read_latest_comments(spark: SparkSession, root: str, unique: bool) -> DataFrame:
    comments_df = _open_existing_dataset(spark, root).read()
    return comments_df if unique else dataset.get_latest_versions(comments_df)


@command(DELIVERY, Argument("quarantine", "folder for the lines that cannot be loaded"))
def audit_delivery(spark: SparkSession, delivery: str, quarantine: str) -> None:
    """Print a delivery's schema and valid line counts per file, and quarantine invalid lines."""
    lines = read_numbered_lines(spark, delivery, "src_file")
    show(
        {
            "fields": deliveries.infer_schema(lines),
            "files": deliveries.audit_lines(lines, quarantine),
        }
    )


@command(
    DELIVERY,
    COMMENTS,
    Argument("--by-year", "write one folder per year", action="store_true"),
    ALL_FIELDS_OPTION,
)
def convert(
    spark: SparkSession, delivery: str, comments: str, by_year: bool, all_fields: bool
) -> None:
    """Convert JSON Lines comments to gzip-compressed Parquet."""
    lines = _read_intact_lines(spark, delivery)
    records = (
        deliveries.parse_full_records(lines)[0] if all_fields else parse_records(lines)
    )
    if by_year:
        dataset.write_by_year(records, comments, ARCHIVE_COMPRESSION)
    else:
        overwrite_parquet(records, comments, compression=ARCHIVE_COMPRESSION)


@command(DELIVERY, COMMENTS, *STREAMING_OPTIONS)
def follow_comments(
    spark: SparkSession, delivery: str, comments: str, every: str | None, restarts: int
) -> None:
    """Append JSON Lines comment files to a year-partitioned dataset as they arrive."""
    run_with_restarts(lambda: start_ingest(spark, delivery, comments, every), restarts)


@command(DELIVERY, COMMENTS)
def upsert(spark: SparkSession, delivery: str, comments: str) -> None:
    """Upsert a delivery into the year-partitioned dataset, keeping the latest comment versions."""
    records = parse_records(read_numbered_lines(spark, delivery, "src_file"))
    changes = dataset.upsert(
        dataset.open_dataset(spark, comments, ARCHIVE_COMPRESSION), records
    )
    show({"changes": changes.groupBy("action").count()})


@command(DELIVERY, COMMENTS, Argument("year", "the year to replace", type=int))
def backfill(spark: SparkSession, delivery: str, comments: str, year: int) -> None:
    """Overwrite one year partition of the comments with a delivery's records for that year."""
    records = parse_records(_read_intact_lines(spark, delivery))
    dataset.backfill_year(_open_existing_dataset(spark, comments), records, year)


@command(COMMENTS)
def compact(spark: SparkSession, comments: str) -> None:
    """Compact the year partitions that have small files."""
    print(f"compacted {len(_open_existing_dataset(spark, comments).compact())} years")


@command(DELIVERY, COMMENTS)
def count(spark: SparkSession, delivery: str, comments: str) -> None:
    """Count the rows in a JSON Lines directory and in a Parquet dataset."""
    show({"row counts": deliveries.count_rows(spark, delivery, comments)})


@command(
    COMMENTS,
    *WAREHOUSE_ARGUMENTS,
    Argument("--year", "the year to report on", type=int, default=reports.REPORT_YEAR),
    Argument(
        "--length-years",
        "the years of the report on comment length",
        type=int,
        nargs="+",
        default=reports.LENGTH_YEARS,
    ),
)
def comment_reports(
    spark: SparkSession, comments: str, warehouse: str, database: str | None, **years
) -> None:
    """Write and print the five activity reports for the year-partitioned comment dataset."""
    table = _open_existing_dataset(spark, comments)
    show(reports.run_reports(table, Warehouse(spark, warehouse, database), **years))


@command(
    COMMENTS,
    Argument("analysis", "one of %(choices)s", choices=ANALYSES, metavar="analysis"),
    Argument("output", "folder for the result, as Parquet"),
    Argument(
        "--model", "for the topic analyses, a model from fit-topics; default: fit one"
    ),
    UNIQUE,
)
def analyze(
    spark: SparkSession,
    comments: str,
    analysis: str,
    output: str,
    model: str | None,
    unique: bool,
) -> None:
    """Run a thread, network or topic analysis on the year-partitioned comment dataset."""
    if model and not analysis.startswith("topic-"):
        raise SystemExit("--model is only for the topic analyses")
    options = {"model": TopicModel.load(spark, model)} if model else {}
    result = ANALYSES[analysis](
        _read_latest_comments(spark, comments, unique), **options
    )
    print_preview(analysis, overwrite_parquet(result, output))


@command(
    COMMENTS,
    Argument("model", "a new folder for the model and its vocabulary"),
    Argument(
        "--topics", "default: %(default)s", type=int, default=TopicSettings.topics
    ),
    UNIQUE,
)
def fit_topics(
    spark: SparkSession, comments: str, model: str, topics: int, unique: bool
) -> None:
    """Fit a topic model on the year-partitioned comment dataset and save it."""
    settings = TopicSettings(topics=topics)
    topic_model = TopicModel.fit(
        build_corpus(_read_latest_comments(spark, comments, unique), settings), settings
    )
    topic_model.save(model)
    show({"topics": topic_model.describe()})


@command(
    Argument(
        "inbox", "folder in which Parquet files of line_id and line land, as from pack"
    ),
    Argument("model", "a model from fit-topics"),
    Argument("output", "folder for the labelled comments"),
    *STREAMING_OPTIONS,
)
def label_comments(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    every: str | None,
    restarts: int,
) -> None:
    """Label incoming comments with topics from a saved model."""
    run_with_restarts(
        lambda: LabelledComments(spark, output).start(inbox, model, every), restarts
    )
