"""Exact overlaps between groups, using a set-similarity join with prefix filtering.

A self-join on member is quadratic in the number of groups per member, which is too expensive for
high-frequency members such as bots. However, two groups that share at least t members still share
one after each excludes its t - 1 most frequent members (Chaudhuri, Ganti and Kaushik, 2006), so
those members are skipped during candidate generation. Each group stores them in a bitmask instead,
and the bitmasks are intersected only for candidate pairs. All counts remain exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_n_rows
from footfall.sources.scratch import Scratch

# Number of most frequent members that get a bit in the mask and can be excluded from a prefix.
MASK_BITS = 63

# Approximate number of groups per tile. Tiling spreads one member's self-join across tasks.
TILE_GROUPS = 256


def find_overlapping_groups(
    memberships: DataFrame,
    min_shared: int,
    jaccard_denominator: int | None = None,
    tile_groups: int = TILE_GROUPS,
) -> DataFrame:
    """Return the pairs of groups with at least `min_shared` members in common.

    `memberships` must be a materialized table of distinct, non-null `group` and `member` rows. The
    result has the groups a < b and the sizes of their intersection (`shared`) and union (`either`).

    If `jaccard_denominator` is set, pairs also need a Jaccard similarity of at least
    1 / `jaccard_denominator`. Large groups then need a larger overlap and get shorter prefixes,
    and pairs whose sizes differ too much are pruned.
    """

    def required_overlap(size_expr: str) -> Column:
        jaccard_bound = (
            f"({size_expr} + {jaccard_denominator - 1}) div {jaccard_denominator}"
            if jaccard_denominator
            else "0"
        )
        return F.expr(f"greatest({min_shared}, {jaccard_bound})")

    scratch = Scratch(memberships.sparkSession, "overlap")
    member_counts = scratch.table(
        memberships.groupBy("member")
        .agg(F.count("*").alias("breadth"))
        .where("breadth > 1")
    )
    member_bits = top_n_rows(
        member_counts, [F.desc("breadth"), "member"], MASK_BITS
    ).selectExpr("member", "shiftleft(1L, position - 1) AS bit")
    with_bits = memberships.join(F.broadcast(member_bits), "member", "left").fillna(
        0, "bit"
    )

    groups = with_bits.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_or("bit").alias("bits")
    )
    ones = F.array_repeat(
        F.lit(1), F.least(required_overlap("size") - 1, F.lit(MASK_BITS)).cast("int")
    )
    prefix_mask = F.aggregate(ones, "bits", lambda mask, x: mask.bitwiseAND(mask - x))
    groups = groups.where(F.col("size") >= min_shared).withColumn(
        "proposing", prefix_mask
    )

    prefix_rows = (
        lookup_join(
            lookup_join(with_bits, scratch.table(groups), "group"),
            member_counts,
            "member",
        )
        .where("bit & proposing = bit")
        .selectExpr(
            "member",
            "struct(group, size, bits, proposing) AS side",
            f"breadth div {tile_groups} + 1 AS tiles",
            "pmod(xxhash64(group), tiles) AS own",
        )
        .selectExpr("member", "side", "own", "explode(sequence(0, tiles - 1)) AS other")
    )
    left = prefix_rows.toDF("member", "a", "row", "column")
    right = prefix_rows.toDF("member", "b", "column", "row")
    suffix_overlap = "bit_count(a.bits & b.bits) - bit_count(a.proposing & b.proposing)"
    return (
        left.join(right.hint("merge"), ["member", "row", "column"])
        .where("a.group < b.group")
        .where(
            F.least("a.size", "b.size") >= required_overlap("greatest(a.size, b.size)")
        )
        .groupBy(
            F.col("a.group").alias("a"),
            F.col("b.group").alias("b"),
            F.expr("a.size + b.size").alias("sizes"),
            F.expr(suffix_overlap).alias("set_aside"),
        )
        .count()
        .selectExpr("a", "b", "count + set_aside AS shared", "sizes - shared AS either")
        .where(F.col("shared") >= required_overlap("either"))
    )
