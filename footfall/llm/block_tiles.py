"""Partition the Jaccard join into tiles so that each task multiplies at most two row blocks.

An *assignment* records a row's membership in a group, and each group is hash-partitioned into
blocks. A *tile* is the product of a group's `left` and `right` blocks. It lists each `row` with its
`in_left` and `in_right` flags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import salted_join
from footfall.sources.scratch import Scratch

# Target block size. A block gets fewer rows if it would otherwise exceed the shingle target.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000

# The per-row cost of a product grows with block size, so rows are first compared with their
# group's centre in smaller partitions, called strips.
STRIPS_PER_BLOCK = 8


def assign_blocks(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep rows with a size-compatible candidate in their group, and add block and strip counts.

    A group's `centre` is the row with the fewest shingles rarer than the group's own shingle.
    """
    group_stats = candidates.groupBy("group").agg(
        F.count("*").alias("n"),
        F.max("at_home").alias("is_home"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
        F.min(F.struct("rarer", "row"))["row"].alias("centre"),
        F.ceil(_fractional_block_count()).alias("blocks"),
        F.ceil(_fractional_block_count() * STRIPS_PER_BLOCK).alias("strips"),
    )
    eligible_groups = scratch.table(
        group_stats.where("n > 1 AND is_home AND smallest <= largest_wanted")
    )
    return (
        salted_join(candidates, eligible_groups, "group", counted_in="n")
        .where(
            "row = centre OR smallest <= largest_partner AND n_shingles <= largest_wanted"
        )
        .select("group", "row", "doc_id", "n_shingles", "centre", "blocks", "strips")
    )


def build_all_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each block with itself and with every other block in its group."""
    return _cross_with_blocks(assignments, _hash_to_block("blocks"), F.col("blocks"))


def build_diagonal_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each strip with itself, replicating a group's centre to all of its strips."""
    with_centre = F.explode(F.array("row", "centre")).alias("row")
    rows = assignments.select(
        "group", _hash_to_block("strips").alias("strip"), with_centre
    ).distinct()
    return _assign_tiles(rows, F.col("strip"), F.col("strip"))


def build_unresolved_tiles(
    assignments: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """In multi-strip groups, pair the rows not yet connected to the centre with all rows."""
    labelled = assignments.where("strips > 1").join(
        components, F.col("doc_id") == F.col("node"), "left"
    )
    labelled = scratch.table(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    centres = labelled.groupBy("group").agg(
        F.count("*").alias("n"),
        F.max_by("component", F.expr("row = centre")).alias("central"),
    )
    with_centres = salted_join(
        labelled, scratch.table(centres), "group", counted_in="n"
    )
    rows = with_centres.selectExpr(
        "`group`", "row", "n_shingles", "component != central AS is_open"
    )

    block_counts = rows.groupBy("group").agg(
        F.count("*").alias("n"),
        F.ceil(_fractional_block_count("is_open")).alias("open"),
        F.ceil(_fractional_block_count("NOT is_open")).alias("settled"),
    )
    with_counts = salted_join(
        rows, scratch.table(block_counts.where("open > 0")), "group", counted_in="n"
    )
    is_open = F.col("is_open")
    # Unresolved (`open`) blocks are numbered first and pair with every block. Resolved
    # (`settled`) blocks pair only with unresolved ones.
    block = F.when(is_open, _hash_to_block("open")).otherwise(
        F.col("open") + _hash_to_block("settled")
    )
    return _cross_with_blocks(
        with_counts,
        block,
        F.col("open") + F.when(is_open, F.col("settled")).otherwise(0),
    )


def _fractional_block_count(predicate: str = "true") -> Column:
    """Return an aggregate for the fractional block count of the rows matching `predicate`."""
    by_rows = F.count_if(F.expr(predicate)) / BLOCK_ROWS
    by_shingles = F.sum(F.when(F.expr(predicate), F.col("n_shingles"))) / BLOCK_SHINGLES
    return F.greatest(by_rows, by_shingles)


def _hash_to_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("row"), n_blocks_col)


def _cross_with_blocks(
    df: DataFrame, block: Column, n_other_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its block with its group's first `n_other_blocks`."""
    other_blocks = F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    return _assign_tiles(df.withColumn("other", other_blocks), block, F.col("other"))


def _assign_tiles(df: DataFrame, block: Column, other_block: Column) -> DataFrame:
    return df.select(
        *("group", "row"),
        F.least(block, other_block).alias("left"),
        F.greatest(block, other_block).alias("right"),
        (block <= other_block).alias("in_left"),
        (block >= other_block).alias("in_right"),
    )
