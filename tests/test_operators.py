"""Test the generic operators against brute-force results on random input with hot keys."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from footfall.operators import sketches
from footfall.operators.chunks import repartition_work
from footfall.operators.joins import lookup_join
from footfall.operators.ranges import RangeIndex
from footfall.operators.ranking import distributed_row_number, top_n_per_group
from footfall.operators.sessions import (
    merge_sessions,
    get_session_transitions,
    sessionize,
)
from footfall.operators.tasks import deduplicate_within_batches
from footfall.session import overridden
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_keys_and_preserves_rows(spark, as_if_huge, how):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS value")
    with overridden(spark, NO_COALESCING):
        joined_df = lookup_join(skewed_df, lookup_df, "key", how)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_range_lookup_selects_match_with_highest_start(spark, broadcast_rows):
    rng = random.Random(2)
    starts = rng.sample(range(-3000, 60_000), 300)
    widths = [-1, 0, 7, 300, 9000]
    ranges = [(start, start + rng.choice(widths), f"r{start}") for start in starts]
    numbers = [
        None,
        *(bound + offset for r in ranges for bound in r[:2] for offset in (-1, 0, 1)),
    ]

    def find_best_match(number):
        matches = [r for r in ranges if number is not None and r[0] <= number <= r[1]]
        return max(matches)[2] if matches else None

    ranges_df = spark.createDataFrame(ranges, "low long, high long, name string")
    points_df = spark.createDataFrame([(number,) for number in numbers], "number long")
    result_df = RangeIndex(ranges_df, "low", "high", broadcast_rows).lookup(
        points_df, F.col("number")
    )
    assert_same_rows(
        result_df.collect(), [(number, find_best_match(number)) for number in numbers]
    )
    plan = get_executed_plan(result_df)
    assert "NestedLoop" not in plan
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_rows)


def test_distributed_row_number_handles_groups_spanning_partitions(spark):
    df = spark.range(3000).selectExpr("nullif(least(id % 5, 2), 0) AS key", "id")
    with overridden(spark, NO_COALESCING):
        group_ranks = collect_sorted_rows(
            distributed_row_number(df, ["key"], [F.desc("id")])
        )
        global_ranks = collect_sorted_rows(distributed_row_number(df, [], ["id"]))
    assert group_ranks == collect_sorted_rows(
        top_n_per_group(df, ["key"], [F.desc("id")], 3000)
    )
    assert all(position == id + 1 for _, id, position in global_ranks)


def test_repartition_work_assigns_one_partition_per_row_for_small_input(spark):
    partition_ids = (
        repartition_work(spark.range(0, 300, 1, 30), 300)
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(set(partition_ids)) == 300


def test_batch_deduplication_preserves_keys_and_reduces_hot_key_duplicates(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    key_counts = Counter(
        key for (key,) in deduplicate_within_batches(df, "key").collect()
    )
    assert key_counts == {None: 3} | {id: 1 for id in range(9000) if id % 3}


class TestSessions:
    GAP = 10

    @pytest.fixture
    def events(self):
        rng = random.Random(3)
        event_times = [
            (rng.choice("aaabc"), rng.randrange(-900, 900)) for _ in range(600)
        ]
        event_times += [("a", 5)] * 300
        rng.shuffle(event_times)
        return sorted(
            (key, second, i - 400) for i, (key, second) in enumerate(event_times)
        )

    def table(self, spark, events):
        df = spark.createDataFrame(events, "key string, second long, serial long")
        return df.selectExpr("*", "timestamp_seconds(second) AS time", "1 AS size")

    def expected_sessions(self, events):
        sessions = []
        for key, second, _ in events:
            if (
                sessions
                and sessions[-1][0] == key
                and second - sessions[-1][2] <= self.GAP
            ):
                sessions[-1][2:] = second, sessions[-1][3] + 1
            else:
                sessions.append([key, second, second, 1])
        epoch = dt.datetime(1970, 1, 1)
        return [
            (
                key,
                epoch + dt.timedelta(seconds=start),
                epoch + dt.timedelta(seconds=end),
                size,
            )
            for key, start, end, size in sessions
        ]

    def test_sessionize(self, spark, events):
        sessions_df = sessionize(
            self.table(spark, events), ["key"], "time", {"size": F.sum}, self.GAP
        )
        assert_same_rows(
            collect_sorted_rows(sessions_df), self.expected_sessions(events)
        )

    def test_merged_partial_sessions_match_full_sessionization(self, spark, events):
        even_df, odd_df = (
            sessionize(
                self.table(spark, batch), ["key"], "time", {"size": F.sum}, self.GAP
            )
            for batch in (events[::2], events[1::2])
        )
        merged_df = merge_sessions(
            even_df.union(odd_df), ["key"], {"size": F.sum}, self.GAP
        )
        assert_same_rows(collect_sorted_rows(merged_df), self.expected_sessions(events))

    def test_session_transitions(self, spark, events):
        transitions_df = get_session_transitions(
            self.table(spark, events), ["key"], "time", "serial", "serial", self.GAP, 16
        )
        expected = [
            (previous[2], current[2])
            for _, group in groupby(events, lambda event: event[0])
            for previous, current in pairwise(group)
            if current[1] - previous[1] <= self.GAP
        ]
        assert_same_rows(transitions_df.collect(), expected)


def test_distinct_estimate_is_accurate_and_ignores_duplicates_and_partitioning(spark):
    def estimate(num_rows, num_partitions):
        df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "0 AS key", "id % 200000 AS value"
        )
        sketch_df = sketches.build_distinct_sketches(df, ["key"], F.col("value"))
        return sketch_df.select(
            sketches.estimate_distinct_count(F.col("sketch"))
        ).first()[0]

    assert (
        estimate(200_000, 1)
        == estimate(700_000, 300)
        == pytest.approx(200_000, rel=0.03)
    )


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    total = 2_000_000
    bucket = "pmod(xxhash64(id), 10000)"
    df = spark.range(0, total, 1, 300).selectExpr(
        f"CASE WHEN {bucket} < 3000 THEN 'hot' WHEN {bucket} < 3011 THEN 'heavy' "
        f"WHEN {bucket} < 3015 THEN 'light' ELSE string(id) END AS value"
    )
    exact_counts = dict(df.groupBy("value").count().where("count > 1").collect())
    actual = dict(sketches.find_frequent_values(df, "value", 0.001).collect())
    expected = {name: exact_counts[name] for name in ("hot", "heavy")}
    assert actual == pytest.approx(expected, abs=0.0005 * total)
