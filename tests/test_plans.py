"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from footfall.catalog import discover_snapshot_queries
from footfall.plans.comments.dataset import lookup_stored_versions, with_year
from footfall.plans.community import threads
from footfall.plans.weblog import enrich, journeys, reports
from footfall.plans.weblog.dimensions import prepare_dimensions
from footfall.plans.weblog.lookups import Lookups
from footfall.plans.weblog.sql import WEBLOG_ENRICH
from footfall.session import side_by_side
from footfall.sources.access_log import parse_lines
from footfall.sources.scratch import materialize
from footfall.sources.snapshot import Snapshot
from tests.builders import log_line
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_rows

QUERIES = discover_snapshot_queries()


def find_column_scans(plan: str, column: str) -> list[str]:
    return re.findall(rf"FileScan parquet \[([^\]]*\b{column}#[^\]]*)\]", plan)


def find_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def get_fully_cached_rdd_ids(spark) -> set[int]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    storage_info = context.getRDDStorageInfo()
    return {
        rdd.id()
        for rdd in storage_info
        if rdd.numCachedPartitions() == rdd.numPartitions()
    }


def test_single_year_query_prunes_partitions(spark, awkward):
    plan = get_executed_plan(QUERIES["comments_single_year"](spark, awkward))
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2012", plan)


def test_year_filter_is_pushed_down_on_unpartitioned_comments(spark, awkward):
    plan = get_executed_plan(QUERIES["top_communities"](spark, awkward))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(created_utc,1388534400", plan
    )


@pytest.mark.parametrize(
    "name", ["top_communities", "best_time_melted", "thread_summary"]
)
def test_reports_prune_unused_body_column(spark, awkward, name):
    [columns] = find_column_scans(
        get_executed_plan(QUERIES[name](spark, awkward)), "created_utc"
    )
    assert "body" not in columns


def test_enrichment_parses_once_and_shuffles_only_countries(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    plan = get_executed_plan(
        enrich.enrich_lines(snapshot.table("access_lines"), Lookups.of(snapshot))
    )
    assert find_shuffle_keys(plan) == ["cca2"]
    assert plan.count("regexp_replace(line") == 1


def test_each_user_agent_is_classified_once_at_scale(spark, awkward, as_if_huge):
    snapshot = Snapshot(spark, awkward)
    lines_df = snapshot.table("access_lines")
    lookups = Lookups.of(snapshot)
    clients_df = materialize(enrich.count_clients(lines_df))
    dimensions = prepare_dimensions(clients_df, lookups, snapshot.warehouse)
    plan = get_executed_plan(
        enrich.join_dimensions(parse_lines(lines_df), clients_df, dimensions, lookups)
    )
    assert "Firefox" not in plan and plan.count("regexp_replace(line") == 1
    assert set(find_shuffle_keys(plan)) == {"agent", "cca2"}
    requests_df = enrich.build_requests(lines_df, lookups, snapshot.warehouse)
    assert_matches_sql(requests_df, awkward, WEBLOG_ENRICH)


def test_lookup_and_request_tables_are_built_from_single_log_scan(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    cached_before = get_fully_cached_rdd_ids(spark)
    read_count = spark.sparkContext.accumulator(0)

    def count_read(line):
        read_count.add(1)
        return (line,)

    # Synthetic data: a duplicate request, one without a country, and two malformed lines.
    raw_lines = [
        log_line(agent="a"),
        log_line(agent="a"),
        log_line("nowhere", "b"),
        "junk",
        None,
    ]
    lines_df = (
        spark.sparkContext.parallelize(raw_lines, 2).map(count_read).toDF("line string")
    )
    requests_df = enrich.build_requests(
        lines_df, Lookups.of(snapshot), snapshot.warehouse
    )
    assert requests_df.count() == 2
    assert collect_sorted_rows(snapshot.warehouse.table("client_addresses")) == [
        ("10.0.0.1",),
        ("nowhere",),
    ]
    assert collect_sorted_rows(snapshot.warehouse.table("agents").select("agent")) == [
        (None,),
        ("a",),
        ("b",),
    ]
    assert get_fully_cached_rdd_ids(spark) <= cached_before
    assert read_count.value == len(raw_lines)


def test_visitor_reports_materialize_caches_before_running_concurrently(
    spark, awkward, monkeypatch
):
    cached_before = get_fully_cached_rdd_ids(spark)
    cache_counts_at_start = []

    def spy_side_by_side(session, *steps):
        cache_counts_at_start.append(
            len(get_fully_cached_rdd_ids(spark) - cached_before)
        )
        return side_by_side(session, *steps)

    monkeypatch.setattr(reports, "side_by_side", spy_side_by_side)
    QUERIES["weblog_visitor_reports"](spark, awkward)
    assert cache_counts_at_start == [2]
    assert get_fully_cached_rdd_ids(spark) <= cached_before


def test_upsert_aggregates_only_incoming_ids(spark, awkward):
    stored_df = with_year(Snapshot(spark, awkward).table("forum_comments"))
    plan = get_executed_plan(
        lookup_stored_versions(stored_df, materialize(stored_df.limit(2)))
    )
    assert re.search(
        r"(?s)partial_max\(retrieved_on.*BroadcastHashJoin.*LeftSemi", plan
    )
    assert find_shuffle_keys(plan) == ["id"]


def transition_counts(spark, folder):
    snapshot = Snapshot(spark, folder)
    views_df = journeys.parse_page_views(snapshot.lines("access_lines"))
    return journeys.count_transitions(Lookups.of(snapshot).located(views_df))


LOG_REPORTS = ["audience_cube", "visitor_sessions", "weblog_sql_functions"]


@pytest.mark.parametrize("report", [*map(QUERIES.get, LOG_REPORTS), transition_counts])
def test_log_reports_scan_once_without_python_udfs_or_nested_loop_joins(
    spark, awkward, report
):
    plan = get_executed_plan(report(spark, awkward))
    assert plan.count("regexp_replace(line") == 1
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample):
    plan = get_executed_plan(QUERIES["best_time_per_community"](spark, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_comments_are_deduplicated_before_shuffle(spark, awkward):
    plan = get_executed_plan(QUERIES["thread_summary"](spark, awkward))
    assert re.search(
        r"Exchange hashpartitioning\(id#.*\n.*WindowGroupLimit .* 1, Partial", plan
    )


def test_thread_authors_are_counted_without_extra_shuffle(spark, awkward):
    plan = get_executed_plan(QUERIES["thread_summary"](spark, awkward))
    keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert keys == ["link_id", "link_id, part", "id"]


@pytest.mark.parametrize("author", ["string(id)", "'bot'", "string(NULL)"])
def test_salting_splits_large_thread_evenly_regardless_of_author_skew(spark, author):
    columns = "string(id) AS id", "'t3_x' AS link_id", f"{author} AS author"
    counts_df = (
        threads._partition_by_salted_thread(spark.range(50_000).selectExpr(*columns))
        .groupBy("part")
        .count()
    )
    sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 50_000 and max(sizes) < 2 * threads.COMMENTS_PER_PART
