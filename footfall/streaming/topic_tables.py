"""Consumers that parse each topic's JSON messages into a typed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import json_values
from footfall.functions.json_values import INTEGER, NUMBER, STRING, STRINGS, FieldType
from footfall.streaming import jobs

# Field types for each topic, keyed by JSON path. Columns are named after the last path segment.
TOPIC_FIELDS = {
    "web_traffic": {
        "lat": NUMBER,
        "lng": NUMBER,
        "page": STRING,
        "geo.country": STRING,
    },
    "twitter": {
        "text": STRING,
        "tags": STRINGS,
        "place": STRING,
        "user.handle": STRING,
        "user.followers": INTEGER,
    },
    "hackernews": {"rank": INTEGER, "title": STRING, "link": STRING},
    "sensors": {
        "sensor_id": STRING,
        "temperature": NUMBER,
        "humidity": NUMBER,
        "timestamp": INTEGER,
    },
    "market_orders": {
        "symbol": STRING,
        "bid_price": NUMBER,
        "quantity": INTEGER,
        "trade_type": STRING,
        "timestamp": INTEGER,
    },
}
QUARANTINE = "quarantine"


class TopicTables:
    """One table per topic under `root`, plus a quarantine table for messages that yield no rows.

    A JSON object produces one row, and a JSON array produces one row per object it contains.
    Fields that are missing or have the wrong JSON type are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fields: Mapping[str, Mapping[str, FieldType]] = TOPIC_FIELDS,
    ):
        self.spark = spark
        self.root = root
        self.fields = fields

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of `topic` and `value`, with exactly-once appends to each table."""
        decoded_df = records.select("topic", F.col("value").cast("string"))
        parsed_df = json_values.with_json_items(decoded_df, "value")
        has_rows = F.col("topic").isin(*self.fields) & (F.size("items") > 0)
        tables = {QUARANTINE: parsed_df.where(~has_rows).select("topic", "value")}
        for topic, fields in self.fields.items():
            items = parsed_df.where(F.col("topic") == topic).select(
                F.explode("items").alias("item")
            )
            field_exprs = (
                json_values.variant_field_sql("item", *field)
                for field in fields.items()
            )
            tables[topic] = items.selectExpr(*field_exprs).toDF(*self._columns(topic))
        return [
            jobs.start_parquet_append(df, f"{self.root}/{name}", [], trigger_interval)
            for name, df in tables.items()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a topic table or the quarantine table."""
        schema = ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self._columns(name).items()
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def register_views(self, prefix: str = "feed") -> dict[str, str]:
        """Register each table's current data as temp view `<prefix>_<table>`; return the names."""
        views = {name: f"{prefix}_{name}" for name in (*self.fields, QUARANTINE)}
        for name, view in views.items():
            self.read(name).createOrReplaceTempView(view)
        return views

    def _columns(self, name: str) -> dict[str, str]:
        if name == QUARANTINE:
            return {"topic": "string", "value": "string"}
        return {
            path.rpartition(".")[2]: field_type.sql
            for path, field_type in self.fields[name].items()
        }
