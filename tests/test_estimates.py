"""Tests that approximate queries stay within their documented error bounds."""

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest

from footfall.plans.comments import queries as comments
from footfall.plans.comments.sql import DATED_COMMENTS
from footfall.plans.weblog import queries as weblog
from footfall.plans.weblog.sql import STEPS
from tests.support import fetch_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_user_count(user_count: int):
    return pytest.approx(user_count, rel=0.05, abs=2)


def test_users_per_country(spark, folder):
    exact_counts = fetch_rows(
        folder,
        f"{STEPS} SELECT cca3, count(*), count(DISTINCT visitor) FROM requests GROUP BY 1",
    )
    actual = {
        row[0]: row[1:]
        for row in weblog.users_per_country_approx(spark, folder).collect()
    }
    assert actual == {
        cca3: (events, approx_user_count(users)) for cca3, events, users in exact_counts
    }


def test_daily_and_weekly_visitors(spark, folder):
    visitors_by_day = dict(
        fetch_rows(
            folder,
            f"{STEPS} SELECT time::DATE, list(visitor) FROM requests WHERE time NOTNULL GROUP BY 1",
        )
    )

    def approx_visitors(end_date: dt.date, window_days: int):
        daily_visitors = (
            visitors_by_day.get(end_date - dt.timedelta(offset), [])
            for offset in range(window_days)
        )
        return approx_user_count(len(set().union(*daily_visitors)))

    actual = {
        row[0]: row[1:] for row in weblog.visitor_rollup_approx(spark, folder).collect()
    }
    assert actual == {
        day: (
            len(visitors_by_day[day]),
            approx_visitors(day, 1),
            approx_visitors(day, 7),
        )
        for day in visitors_by_day
    }


def test_heavy_hitter_addresses(spark, folder):
    counts_sql = f"{STEPS} SELECT ip1, count(*) FROM log WHERE ip1 NOTNULL GROUP BY 1"
    exact_counts = dict(fetch_rows(folder, counts_sql))
    total = sum(exact_counts.values())
    actual = dict(weblog.heavy_addresses_approx(spark, folder).collect())
    assert {
        ip for ip, count in exact_counts.items() if count >= 0.001 * total
    } <= actual.keys()
    for ip, estimate in actual.items():
        assert exact_counts[ip] >= 0.0005 * total >= abs(estimate - exact_counts[ip])


def test_score_quantiles(spark, folder):
    groups = fetch_rows(
        folder,
        f"""SELECT subreddit, year, list(score ORDER BY score) FROM ({DATED_COMMENTS})
            WHERE score NOTNULL AND year NOTNULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in comments.score_quantiles_approx(spark, folder).collect()
    }
    assert len(actual) == len(groups)
    for subreddit, year, scores in groups:
        count, *estimates = actual[subreddit, year]
        assert count == len(scores)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(scores, estimate) + 1, bisect_right(scores, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
