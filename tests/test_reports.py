"""Test reports on synthetic rows with results that can be verified by hand."""

import datetime as dt
import struct
from itertools import count

import pytest

from footfall.plans.comments import dataset
from footfall.plans.community import queries as community
from footfall.plans.weblog import queries as weblog
from footfall.sources.snapshot import Snapshot
from footfall.streaming import queries as streaming
from tests.awkward import build_edge_case_tables
from tests.builders import comment, epoch, log_line, message, write_snapshot
from tests.support import collect_sorted_rows


def write_log_snapshot(folder, lines: list[str]) -> str:
    return write_snapshot(
        folder, access_lines=[(n, "a.log", line) for n, line in enumerate(lines)]
    )


def at(hour: int) -> str:
    return f"16/Nov/2015:{hour:02}:00:00 +0000"


def test_funnel_counts_only_steps_completed_in_order(spark, tmp_path):
    journeys = {
        "10.0.0.1": [
            "/signup",
            "/blog/a",
            "/other",
            "/product/b",
            "/blog/c",
            "/signup?plan=1",
        ],
        "10.0.0.2": ["/blog/a", "/signup", "/product/b"],
        "10.0.0.3": ["/product/b", "/blog/a", "/signup"],
        "10.0.0.4": ["/product/b", "/signup"],
    }
    lines = [
        log_line(ip, time=at(hour), endpoint=page)
        for ip, pages in journeys.items()
        for hour, page in enumerate(pages)
    ]
    steps = collect_sorted_rows(
        weblog.visitor_funnel(spark, write_log_snapshot(tmp_path, lines[::-1]))
    )
    assert steps == [(1, "/blog/", 3), (2, "/product/", 2), (3, "/signup", 1)]


def test_funnel_breaks_timestamp_ties_by_arrival_order(spark, tmp_path):
    pages = ["/blog/a", "/product/b", "/signup"]
    journeys = {"10.0.0.1": pages, "10.0.0.2": pages[::-1]}
    lines = [
        log_line(ip, endpoint=page)
        for ip, journey in journeys.items()
        for page in journey
    ]
    steps = collect_sorted_rows(
        weblog.visitor_funnel(spark, write_log_snapshot(tmp_path, lines))
    )
    assert [users for *_, users in steps] == [2, 1, 1]


def test_detects_error_spike_after_error_free_hours(spark, tmp_path):
    lines = [log_line(time=at(1))] * 98 + [log_line(time=at(5), code=503)] * 10
    lines += [log_line(time=at(6), code=404)] * 10 + [
        log_line(time=at(99), code=500)
    ] * 10
    [spike] = collect_sorted_rows(
        weblog.error_spikes(spark, write_log_snapshot(tmp_path, lines))
    )
    assert spike[:4] == (dt.datetime(2015, 11, 16, 5), 10, 10, pytest.approx(0.1))


def test_flags_suspected_crawlers_just_above_either_threshold(spark, tmp_path):
    hours = {
        "awake": range(18),
        "sleepless": range(19),
        "quick": [3] * 120,
        "hasty": [3] * 121,
    }
    lines = [
        log_line(agent=agent, time=at(hour)) for agent in hours for hour in hours[agent]
    ]
    suspects_df = weblog.crawler_suspects(
        spark, write_log_snapshot(tmp_path, lines)
    ).where("is_suspect")
    assert collect_sorted_rows(suspects_df.select("agent", "requests")) == [
        ("hasty", 121),
        ("sleepless", 19),
    ]


def test_detects_open_and_closed_feed_gaps_over_five_minutes(spark, tmp_path):
    messages = [
        message(n, "1", delay=delay) for n, delay in enumerate([0, 300, 600.9, 800])
    ]
    messages += [
        message(8, "1", "dead", delay=450),
        message(9, "1", "resting", delay=500),
    ]
    gaps_df = streaming.feed_silences(
        spark, write_snapshot(tmp_path, feed_messages=messages)
    )
    actual = collect_sorted_rows(gaps_df.select("channel", "seconds", "is_open"))
    assert actual == [("dead", 350, True), ("probes", 300.9, False)]


def murmur3(text: str, seed: int) -> int:
    """Compute the 32-bit Murmur3 hash, mixing in each trailing byte as a separate signed block."""

    def rotl32(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = text.encode(), seed % 2**32
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotl32(state ^ rotl32(block * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = (state ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state + 2**31) % 2**32 - 2**31


def test_visitor_hash_keys_reports_32_bit_collisions(spark, tmp_path):
    ip, seen = "10.0.0.1", {}
    for agent in (f"é/{n * n}" for n in count()):
        if seen.setdefault(key := murmur3(agent, murmur3(ip, 42)), agent) != agent:
            break
    agents = [agent, agent, seen[key], ""]
    lines = [
        *(log_line(ip, ua, time=at(99)) for ua in agents),
        log_line("11.0.0.1"),
        "junk",
    ]
    tables = build_edge_case_tables() | {
        "access_lines": [(n, "a", line) for n, line in enumerate(lines)]
    }
    assert collect_sorted_rows(
        weblog.visitor_hash_keys(spark, write_snapshot(tmp_path, **tables))
    ) == sorted(
        [
            (ip, "", murmur3("", murmur3(ip, 42)), 1, 1, 1),
            (ip, agent, key, 2, 2, 3),
            (ip, seen[key], key, 1, 2, 3),
        ]
    )


def test_community_migration_requires_consecutive_years(spark, tmp_path):
    history = [
        (2010, "tea"),
        (2011, "tea"),
        (2011, "chess"),
        (2011, "chess"),
        (2013, "go"),
    ]
    rows = [
        comment(
            f"{author}{n}",
            author=author,
            subreddit=name,
            created_utc=epoch(f"{year}-05-05"),
        )
        for author in ("ann", "bob", "[deleted]")
        for n, (year, name) in enumerate(history)
    ]
    migrations_df = community.community_migration(
        spark, write_snapshot(tmp_path, forum_comments=rows)
    )
    assert collect_sorted_rows(migrations_df) == [(2011, "tea", "chess", 2)]


@pytest.mark.parametrize("years", [[1960], [1970], [2011, 2014], [2286]])
def test_year_filter_pushdown_preserves_matching_comments(spark, awkward, years):
    comments_df = Snapshot(spark, awkward).table("forum_comments")
    expected = [
        row
        for row in collect_sorted_rows(dataset.with_year(comments_df))
        if row[-1] in years
    ]
    assert collect_sorted_rows(dataset.filter_by_years(comments_df, *years)) == expected
