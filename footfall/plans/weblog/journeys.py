"""Clickstream analytics: sessions, page transitions, funnels and weekly retention."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import string_array_literal
from footfall.functions.times import parse_log_time, utc_date, utc_hour
from footfall.functions.web import extract_path, visitor_id
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import get_session_transitions, sessionize
from footfall.plans.weblog.enrich import VISITOR_COLUMNS
from footfall.plans.weblog.lookups import Lookups
from footfall.sources.access_log import parse_lines
from footfall.sources.scratch import materialize

# Inactivity timeout: a longer gap between requests ends the session.
SESSION_GAP_SECONDS = 1800

# Upper bounds on plausible human activity, used to flag suspected crawlers.
MAX_DAILY_ACTIVE_HOURS = 18
MAX_HOURLY_REQUESTS = 120

# Path prefixes of the signup funnel's steps, in order.
SIGNUP_FUNNEL = ("/blog/", "/product/", "/signup")


def _visitor_key() -> Column:
    """Return a 16-byte visitor key, which is cheaper to shuffle than the IP and user agent."""
    return F.unhex(visitor_id(F.col("ip1"), F.col("agent"))).alias("visitor")


def parse_page_views(lines: DataFrame) -> DataFrame:
    """Add the visitor columns, datetime and path to parseable lines with a valid timestamp."""
    return (
        parse_lines(lines, [*VISITOR_COLUMNS, "datetime", "endpoint"])
        .withColumn("datetime", evaluate_once(parse_log_time("datetime")))
        .where(F.col("datetime").isNotNull())
        .withColumn("path", extract_path(F.col("endpoint")))
    )


def count_sessions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize page views by visitor, returning each session's start, end and request count."""
    events = views.withColumn("requests", F.lit(1))
    return sessionize(
        events, VISITOR_COLUMNS, "datetime", {"requests": F.sum}, gap_seconds
    )


def describe_sessions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return `count_sessions` plus entry and exit paths. Timestamp ties are broken by line_id."""
    view = F.struct("datetime", "line_id", "path")
    events = views.withColumns({"requests": F.lit(1), "entry": view, "exit": view})
    aggregations = {"requests": F.sum, "entry": F.min, "exit": F.max}
    return (
        sessionize(events, VISITOR_COLUMNS, "datetime", aggregations, gap_seconds)
        .withColumns(
            {"entry_path": F.col("entry.path"), "exit_path": F.col("exit.path")}
        )
        .drop("entry", "exit")
    )


def session_quality(sessions: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute bounce rate, mean requests per session and mean duration by country and browser."""
    duration_seconds = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    visitor_stats = sessions.groupBy(*VISITOR_COLUMNS).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("requests") == 1).alias("bounces"),
        F.sum("requests").alias("requests"),
        F.sum(duration_seconds).alias("seconds"),
    )
    return (
        lookups.with_families(lookups.located(visitor_stats))
        .groupBy("cca3", "browser_family")
        .agg(
            F.sum("visits").alias("sessions"),
            F.count("*").alias("users"),
            (F.sum("bounces") / F.sum("visits")).alias("bounce_rate"),
            (F.sum("requests") / F.sum("visits")).alias("avg_requests"),
            (F.sum("seconds") / F.sum("visits")).alias("avg_seconds"),
        )
    )


def landing_pages(sessions: DataFrame) -> DataFrame:
    """Compute session count, bounce rate and mean requests per session for each entry path."""
    return sessions.groupBy("entry_path").agg(
        F.count("*").alias("sessions"),
        (F.count_if(F.col("requests") == 1) / F.count("*")).alias("bounce_rate"),
        F.avg("requests").alias("avg_requests"),
    )


def flag_suspected_crawlers(
    views: DataFrame,
    max_active_hours: int = MAX_DAILY_ACTIVE_HOURS,
    max_hourly_requests: int = MAX_HOURLY_REQUESTS,
) -> DataFrame:
    """Compute each visitor's peak activity and flag suspected crawlers, regardless of user agent.

    A visitor is flagged for being active in more than `max_active_hours` hours of one UTC day, or
    for making more than `max_hourly_requests` requests in one clock hour.
    """
    epoch_seconds = F.unix_seconds("datetime")
    hourly_counts = views.groupBy(
        *VISITOR_COLUMNS, utc_date(epoch_seconds).alias("day"), utc_hour(epoch_seconds)
    ).count()
    daily_stats = hourly_counts.groupBy(*VISITOR_COLUMNS, "day").agg(
        F.sum("count").alias("requests"),
        F.count("*").alias("hours"),
        F.max("count").alias("peak"),
    )
    visitor_stats = daily_stats.groupBy(*VISITOR_COLUMNS).agg(
        F.sum("requests").alias("requests"),
        F.max("hours").alias("most_hours_in_a_day"),
        F.max("peak").alias("most_requests_in_an_hour"),
    )
    exceeds_active_hours = F.col("most_hours_in_a_day") > max_active_hours
    exceeds_request_rate = F.col("most_requests_in_an_hour") > max_hourly_requests
    return visitor_stats.withColumn(
        "is_suspect", exceeds_active_hours | exceeds_request_rate
    )


def count_transitions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count transitions between consecutive paths within a session."""
    keyed = views.select("*", _visitor_key())
    transitions = get_session_transitions(
        keyed, ["visitor"], "datetime", "line_id", "path", gap_seconds
    )
    by_path_pair = transitions.toDF("from_path", "to_path").groupBy(
        "from_path", "to_path"
    )
    return by_path_pair.agg(F.count("*").alias("transitions"))


def page_transitions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return `count_transitions` plus each pair's share of all transitions from its from_path."""
    counts = materialize(count_transitions(views, gap_seconds))
    totals = materialize(
        counts.groupBy("from_path").agg(F.sum("transitions").alias("total"))
    )
    return lookup_join(counts, totals, "from_path").selectExpr(
        *counts.columns, "transitions / total AS share"
    )


def funnel(views: DataFrame, prefixes: Sequence[str] = SIGNUP_FUNNEL) -> DataFrame:
    """Count the visitors who reach each funnel step in order, matching steps by path prefix.

    Timestamp ties are broken by line_id. Only a visitor's earliest qualifying view of each step
    is kept, since it leaves the most candidate views for the next step.
    """
    funnel_views = materialize(
        views.select(
            "*", F.posexplode(string_array_literal(prefixes)).alias("place", "prefix")
        )
        .where(F.startswith("path", "prefix"))
        .select(_visitor_key(), "place", F.struct("datetime", "line_id").alias("at"))
    )
    converted, step_counts = None, []
    for step_index, prefix in enumerate(prefixes):
        step_views = funnel_views.where(F.col("place") == step_index)
        if converted is not None:
            step_views = lookup_join(step_views, converted, "visitor").where(
                "at > reached_at"
            )
        earliest_views = step_views.groupBy("visitor").agg(
            F.min("at").alias("reached_at")
        )
        converted = materialize(earliest_views)
        step_counts.append(
            converted.select(F.lit(step_index + 1), F.lit(prefix), F.count("*"))
        )
    return reduce(DataFrame.union, step_counts).toDF("step", "prefix", "users")


def active_weeks(views: DataFrame) -> DataFrame:
    """Return one row per visitor and active `week`. Weeks start on Monday, UTC."""
    week_start = F.next_day(
        F.date_sub(utc_date(F.unix_seconds("datetime")), 7), "Monday"
    )
    return views.select(*VISITOR_COLUMNS, week_start.alias("week")).distinct()


def weekly_retention(visitor_weeks: DataFrame) -> DataFrame:
    """Compute weekly cohort retention from `active_weeks`, with cohorts by first active week.

    Both windows have at most one row per week in each partition.
    """
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohort_size = F.max("users").over(Window.partitionBy("cohort_week"))
    return (
        visitor_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*VISITOR_COLUMNS))
        )
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("users"))
        .withColumn("retention", F.col("users") / cohort_size)
    )
