"""Entry points for the comment jobs and reports. Each runs against a snapshot folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.comments import dataset, deliveries, reports
from footfall.sources.comments import parse_records
from footfall.sources.lines import read_lines
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import materialize
from footfall.sources.snapshot import Snapshot


def _load_comments(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.with_year(Snapshot(spark, folder).table("forum_comments"))


def _load_report_year_comments(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.filter_by_years(
        Snapshot(spark, folder).table("forum_comments"), reports.REPORT_YEAR
    )


def _write_partitioned_comments(snapshot: Snapshot) -> PartitionedTable:
    return dataset.write_by_year(
        snapshot.table("forum_comments"), snapshot.work_path("comments")
    )


def comments_json_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the delivered records from plain and bzip2 JSON Lines to gzip Parquet."""
    snapshot = Snapshot(spark, folder)
    lines = read_lines(spark, snapshot.unpack_delivery())
    return deliveries.convert_to_parquet(lines, snapshot.work_path("converted"))


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivery's JSON objects with all their fields, using an inferred schema."""
    return deliveries.all_objects(
        read_lines(spark, Snapshot(spark, folder).unpack_delivery())
    )


def json_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the field names and types of the delivery's files."""
    json_folder = Snapshot(spark, folder).unpack_lines("comment_lines")
    return deliveries.infer_schema(read_lines(spark, json_folder))


def comment_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each delivered file's loadable lines, and its unloadable lines by reason."""
    snapshot = Snapshot(spark, folder)
    return deliveries.audit_lines(
        snapshot.lines("comment_lines"), snapshot.work_path("quarantine")
    )


def dataset_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Print and return the row counts of the delivery and the stored dataset."""
    snapshot = Snapshot(spark, folder)
    json_folder = snapshot.unpack_lines("comment_lines")
    counts = materialize(
        deliveries.count_rows(
            spark, json_folder, _write_partitioned_comments(snapshot).root
        )
    )
    for name, row_count in counts.collect():
        print(f"{name}: {row_count} rows")
    return counts


def comments_partition_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write all comments partitioned by year and read them back."""
    return _write_partitioned_comments(Snapshot(spark, folder)).read()


def comments_single_year(
    spark: SparkSession, folder: str, year: int = 2012
) -> DataFrame:
    """Return one year's comments, reading only that year's partition."""
    _write_partitioned_comments(Snapshot(spark, folder)).read().createOrReplaceTempView(
        dataset.ALL_YEARS_VIEW
    )
    return dataset.select_year(spark, year)


def comments_year_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored dataset's views and return the row count of each."""
    views = dataset.register_year_views(
        _write_partitioned_comments(Snapshot(spark, folder))
    )
    counts = [
        spark.table(view).select(
            F.lit(view).alias("view_name"),
            F.lit(year).cast("int").alias("year"),
            F.count("*").alias("row_count"),
        )
        for view, year in views.items()
    ]
    return reduce(DataFrame.union, counts)


def union_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments from the three year partitions that the length report covers."""
    return reports.register_years_view(
        _write_partitioned_comments(Snapshot(spark, folder)).read()
    )


def comments_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery and return the current comments with the merge action for each."""
    snapshot = Snapshot(spark, folder)
    latest_comments = dataset.with_year(
        dataset.get_latest_versions(snapshot.table("forum_comments"))
    )
    # The shuffle by id leaves every task with rows of every year; rebalance to avoid small files.
    rebalanced = latest_comments.hint("rebalance", "year")
    target = dataset.write_by_year(rebalanced, snapshot.work_path("comments"))
    changes = dataset.upsert(target, parse_records(snapshot.lines("comment_lines")))
    return target.read().join(changes, "id", "left").fillna("kept", "action")


def comments_year_backfill(
    spark: SparkSession, folder: str, year: int = reports.REPORT_YEAR
) -> DataFrame:
    """Backfill one year from the delivery and return the stored dataset's control totals."""
    snapshot = Snapshot(spark, folder)
    target = _write_partitioned_comments(snapshot)
    dataset.backfill_year(target, parse_records(snapshot.lines("comment_lines")), year)
    return dataset.compute_yearly_totals(target.read())


def comments_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored dataset's small files and return its control totals."""
    target = _write_partitioned_comments(Snapshot(spark, folder))
    target.compact()
    return dataset.compute_yearly_totals(target.read())


def comments_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per year."""
    return reports.count_by_year(_load_comments(spark, folder))


def comments_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per weekday in the report year."""
    return reports.count_by_weekday(_load_report_year_comments(spark, folder))


def best_time_to_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Return high-scoring comment counts per Pacific weekday and hour from the warehouse table."""
    return reports.stored_best_time(
        _load_report_year_comments(spark, folder), Snapshot(spark, folder).warehouse
    )


def best_time_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekday and hour with the most high-scoring comments for each community."""
    return reports.best_time_per_community(_load_report_year_comments(spark, folder))


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the best-time counts to one row per weekday."""
    return reports.weekday_by_hour(
        reports.best_time(_load_report_year_comments(spark, folder))
    )


def hour_weekday_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the best-time counts to one row per hour."""
    return reports.hour_by_weekday(
        reports.best_time(_load_report_year_comments(spark, folder))
    )


def best_time_melted(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the best-time counts to long format for a heat map."""
    return reports.unpivot_best_times(
        reports.best_time(_load_report_year_comments(spark, folder))
    )


def length_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean comment length for each score over three years."""
    comments = Snapshot(spark, folder).table("forum_comments")
    filtered_comments = reports.register_years_view(
        dataset.filter_by_years(comments, *reports.LENGTH_YEARS)
    )
    return reports.length_by_score(filtered_comments)


def top_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report year's top 20 communities by comment count."""
    return reports.top_communities(_load_report_year_comments(spark, folder))


def community_yearly_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's top 20 communities by comment count, with their previous-year rank."""
    return reports.yearly_ranks(_load_comments(spark, folder))


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score quantiles per community and year."""
    return reports.score_quantiles(_load_comments(spark, folder))


def comment_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five reports on the stored dataset and union them as (report, label, value) rows."""
    snapshot = Snapshot(spark, folder)
    results = reports.run_reports(
        _write_partitioned_comments(snapshot), snapshot.warehouse
    )
    label_value_exprs = {
        "comments_per_year": ("year", "num_comments"),
        "comments_per_weekday": ("day", "counts"),
        "best_time_to_comment": ("concat(day, ' ', hour)", "score_gt_1k"),
        "length_by_score": ("score", "avg_comment_length"),
        "top_communities": ("subreddit", "num_comments"),
    }
    report_dfs = [
        results[name].selectExpr(
            f"'{name}' AS report",
            f"string({label}) AS label",
            f"double({value}) AS value",
        )
        for name, (label, value) in label_value_exprs.items()
    ]
    return reduce(DataFrame.union, report_dfs)
