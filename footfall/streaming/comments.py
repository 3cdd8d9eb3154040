"""Streaming jobs that ingest comments by year, label them, or publish them to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.comments.dataset import with_year
from footfall.plans.community.topics import TopicModel
from footfall.sources.comments import COMMENT_SCHEMA, parse_records
from footfall.sources.lines import stream_lines
from footfall.sources.listing import watch_folder
from footfall.streaming import jobs
from footfall.streaming.relay import encode_rows
from footfall.streaming.sinks import Sink

COMMENT_TOPIC = "comments"


def start_ingest(
    spark: SparkSession, input_dir: str, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append records from new JSON Lines files to their year partitions, exactly once.

    This job must be the only writer to `root`: readers see only the files it has committed.
    """
    records = with_year(parse_records(stream_lines(spark, input_dir)))
    return jobs.start_parquet_append(records, root, "year", trigger_interval)


class LabelledComments:
    """Topic labels for incoming comments, assigned by a saved model that is never retrained."""

    SCHEMA = (
        "line_id bigint, id string, known_terms bigint, shares array<double>, topic int, "
        "top_terms array<string>"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(
        self, input_dir: str, model_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Label and append each record from new Parquet files of `line_id` and `line`."""
        lines = (
            watch_folder(self.spark)
            .schema("line_id bigint, line string")
            .parquet(input_dir)
        )
        records = parse_records(lines).select("line_id", "id", "body")
        labelled_df = TopicModel.load(self.spark, model_path).label(records)
        return jobs.start_parquet_append(
            labelled_df.drop("body"), self.root, [], trigger_interval
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.root)


def start_publishing(
    spark: SparkSession,
    input_dir: str,
    sink: Sink,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish comments from new Parquet files as one JSON message per row."""
    comments = watch_folder(spark).schema(COMMENT_SCHEMA).parquet(input_dir)
    return sink.start(
        encode_rows(comments, COMMENT_TOPIC), checkpoint_dir, trigger_interval
    )


def decode_published(messages: DataFrame) -> DataFrame:
    """Deserialize the JSON `value` of each consumed message and add the comment columns."""
    comment = F.from_json(F.col("value").cast("string"), COMMENT_SCHEMA)
    return messages.select("*", F.inline(F.array(comment)))
