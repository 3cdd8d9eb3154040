"""Test that every query with a reference SQL statement returns the same result as that SQL."""

import pytest

from footfall.catalog import discover_snapshot_queries
from footfall.plans import orders
from footfall.plans.archives import sql as archives
from footfall.plans.comments import sql as comments
from footfall.plans.community import sql as community
from footfall.plans.community import threads
from footfall.plans.weblog import sql as weblog
from footfall.streaming import sql as streaming
from tests.awkward import build_edge_case_tables
from tests.builders import comment, log_line, write_snapshot
from tests.support import assert_matches_sql

QUERIES = discover_snapshot_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (archives, comments, community, weblog, streaming, orders)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), sample, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name", ["weblog_enrich", "page_transitions", "community_clusters"]
)
def test_matches_sql_on_large_data_code_paths(spark, sample, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, sample), sample, SQL_STATEMENTS[name])


# Synthetic data: logs with no valid requests, and duplicate requests mixed with malformed lines.
EDGE_CASE_LOGS = {
    "empty": [],
    "unreadable": ["junk", "", None],
    "mixed": [
        log_line(),
        log_line(agent=""),
        log_line(time="31/Feb/2015:10:00:00 +0000"),
    ]
    * 2
    + [log_line(ip="nowhere"), "junk", None],
}


@pytest.mark.parametrize("log", EDGE_CASE_LOGS)
@pytest.mark.parametrize("name", ["weblog_enrich", "weblog_visitor_reports"])
def test_matches_sql_on_edge_case_logs(spark, tmp_path, name, log):
    lines = [
        (line_id, "a.log", line) for line_id, line in enumerate(EDGE_CASE_LOGS[log])
    ]
    folder = write_snapshot(
        tmp_path, **build_edge_case_tables() | {"access_lines": lines}
    )
    assert_matches_sql(QUERIES[name](spark, folder), folder, SQL_STATEMENTS[name])


@pytest.mark.parametrize(("size", "hot_keys"), [(0, 1), (30_000, 1), (30_000, 1_000)])
def test_matches_sql_with_salted_thread_aggregation(
    spark, tmp_path, monkeypatch, size, hot_keys
):
    monkeypatch.setattr(threads, "MAX_HOT_KEYS", hot_keys)
    # Synthetic data: large threads with bots and nulls, plus duplicates and updates to link_id.
    rows = [
        comment(
            str(n),
            link_id=["t3_x", "t3_x", "t3_x", "t3_y", "", None, f"t3_{n // 50}"][n % 7],
            author=["bot", "", None, "[deleted]", f"user{n % 900}"][n % 5],
            created_utc=[str(n), "never", None][n % 3],
            score=[n % 11, None, -(2**63), 0][n % 4],
            controversiality=[1, 0, None][n % 3],
        )
        for n in range(size)
    ]
    updates = [
        row | {"retrieved_on": 2_000_000_000, "link_id": "t3_y"} for row in rows[::13]
    ]
    folder = write_snapshot(tmp_path, forum_comments=rows + rows[::9] + updates)
    assert_matches_sql(
        QUERIES["thread_summary"](spark, folder), folder, community.THREAD_SUMMARY
    )
