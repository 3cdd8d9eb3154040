"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Let A be the incidence matrix with one row per shingle set and one column per shingle. The pairwise
intersection sizes are the entries of A @ A.T. Only blocks that can contain a similar pair are
multiplied. Pruning relies on size bounds (Bayardo, Ma and Srikant, 2007), so there are no false
negatives. For a threshold t:

1. Deduplication: identical sets share one row of A.
2. Unique-shingle filter: at most a fraction (1 - t) of a set's shingles, its *slack*, can be
   missing from a similar set. Most rows exceed this with shingles that occur in no other row,
   which can be detected from a leading block of columns alone.
3. Prefix and length filters: with columns sorted by ascending frequency, two similar rows share a
   column among the first slack + 1 of each. The ratio of their sizes is between t and 1 / t.
4. Blocking: columns are grouped by their minimum row ID, so a cluster of near-duplicates falls into
   few groups. Each group's rows are split into blocks, and a task multiplies one pair of blocks.
5. Positional filter: the overlap of two rows is bounded by what remains from their first common
   column (Xiao, Wang, Lin and Yu, 2008). This limits the size of a match, so pages that share only
   a long template are never paired.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial

import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.block_product import EDGES, PAIRS, similar_pairs, spanning_edges
from footfall.llm.block_tiles import (
    build_all_tiles,
    build_diagonal_tiles,
    assign_blocks,
    build_unresolved_tiles,
)
from footfall.llm.columns import temp_column_name
from footfall.llm.texts import (
    TextBatches,
    EncodedWords,
    map_text_batches,
    hash_shingles,
)
from footfall.operators.components import connected_components
from footfall.operators.joins import salted_join
from footfall.session import overridden
from footfall.sources.scratch import Scratch, materialize

# Width of the leading block of columns, as a multiple of a row's slack.
LEAD_FACTOR = 1.75

# Every step is materialized, so its shuffle files can be removed from the executors' disks.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle set holds the distinct sequences of `width` consecutive words, after ASCII
    lowercasing. A shorter text produces a single shingle. A text that is null or has no words has
    an empty set and no matches. Rows with the same doc_id form one graph node with the matches of
    all their texts. A row with a null doc_id has no matches and a null component.

    `members` has one row per input row: `doc_id`, `n_shingles`, and `representative`, the minimum
    doc_id with the same shingle set.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

        with self._working_space() as scratch:
            self.members, distinct_sets = self._classify(docs, scratch)
            viable_rows = materialize(self._viable_rows(distinct_sets))
        with self._working_space() as scratch:
            self._rows = materialize(self._whole_rows(docs, viable_rows))
            candidates = scratch.table(self._candidates(scratch))
            self._seats = materialize(assign_blocks(candidates, scratch))

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct sets: representatives `a` and `b`, `overlap`, `jaccard`.

        A cluster of n near-duplicates has up to n^2 / 2 pairs; `components` avoids listing them.
        """
        return self._multiply(
            build_all_tiles(self._seats), similar_pairs, PAIRS
        ).distinct()

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (minimum connected doc_id).

        The first pass multiplies the diagonal tiles, each including its group's most central row.
        Two rows already connected to that row need not be compared, so the cost for a cluster of
        near-duplicates is linear in its size rather than quadratic.
        """
        with self._working_space() as scratch:
            exact_edges = self.members.select("representative", "doc_id").toDF("a", "b")
            diag_edges = self._multiply(
                build_diagonal_tiles(self._seats), spanning_edges, EDGES
            )
            labels = connected_components(
                scratch.table(exact_edges.union(diag_edges).where("a != b"))
            )
            tiles = scratch.table(build_unresolved_tiles(self._seats, labels, scratch))
            if not tiles.isEmpty():
                cross_edges = self._multiply(tiles, spanning_edges, EDGES)
                labels = connected_components(scratch.table(cross_edges.union(labels)))
        labelled = self.members.join(labels, F.col("doc_id") == F.col("node"), "left")
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component_id)

    @contextmanager
    def _working_space(self) -> Iterator[Scratch]:
        with overridden(self._spark, _SHUFFLE_CLEANUP_CONF), Scratch(
            self._spark, "jaccard"
        ) as scratch:
            yield scratch

    def _slack(self) -> Column:
        numer, denom = self._threshold.as_integer_ratio()
        return F.expr(f"n_shingles * {denom - numer} DIV {denom}")

    def _largest_partner(self) -> Column:
        """Return the maximum size of a similar set that has none of a row's `rarer` shingles."""
        numer, denom = self._threshold.as_integer_ratio()
        return F.expr(
            f"(n_shingles - rarer) * {denom + numer} DIV {numer} - n_shingles"
        )

    def _shingled(self, docs: DataFrame, share: float) -> DataFrame:
        """Replace `text` with its set's size, digest and shingles in the first `share` of columns."""
        batch_fn = partial(_shingle_batches, width=self._width, share=share)
        sets = map_text_batches(
            "text", batch_fn, "n_shingles bigint, digest binary, shingles array<bigint>"
        )
        return docs.withColumn("set", sets).select("*", "set.*").drop("text", "set")

    def _classify(
        self, docs: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate shingle sets, returning the members and each distinct set's leading block."""
        with Scratch(self._spark, "profiles") as temp_scratch:
            shingled = self._shingled(docs, LEAD_FACTOR * float(1 - self._threshold))
            # Materialize the nondeterministic row IDs so that task retries cannot change them.
            profiles = temp_scratch.table(
                shingled.withColumn("row", F.monotonically_increasing_id())
            )
            distinct_sets = scratch.table(_group_identical_sets(profiles))
            return (
                materialize(_expand_set_members(profiles, distinct_sets)),
                distinct_sets,
            )

    def _viable_rows(self, distinct_sets: DataFrame) -> DataFrame:
        """Drop rows whose leading block has more shingles unique to them than their slack allows."""
        entries = distinct_sets.select("row", F.explode("shingles").alias("shingle"))
        doc_freq = entries.groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("row").alias("row")
        )
        unique_counts = doc_freq.where("n = 1").groupBy("row").count()
        with_counts = distinct_sets.drop("shingles").join(unique_counts, "row", "left")
        viable_rows = with_counts.where(F.coalesce("count", F.lit(0)) <= self._slack())
        return viable_rows.select("row", "doc_id", F.col("digest").alias("expected"))

    def _whole_rows(self, docs: DataFrame, viable_rows: DataFrame) -> DataFrame:
        """Build full shingle sets, shuffling the texts once with no sort or later repartition."""
        shingled = self._shingled(
            docs.join(viable_rows.hint("shuffle_hash"), "doc_id"), 1
        )
        matched = shingled.where("digest = expected").select(
            "row", "doc_id", "n_shingles", "shingles"
        )
        return matched.dropDuplicates(["doc_id", "row"])

    def _candidates(self, scratch: Scratch) -> DataFrame:
        """Assign each row to its candidate groups, with its count of `rarer` shingles.

        A group is keyed by a `hub` (the minimum row ID of its columns) and a size bucket. Similar
        sets are at most one bucket apart, so each row is assigned to its own bucket (`at_home`) and
        replicated to the one below.
        """
        entries = self._rows.select("row", F.explode("shingles").alias("shingle"))
        doc_freq = entries.groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("row").alias("hub")
        )
        doc_freq = scratch.table(doc_freq.where("n > 1"))
        shared = salted_join(entries, doc_freq, "shingle", counted_in="n")
        counts = (
            shared.groupBy("row", "n", "hub")
            .count()
            .join(self._rows.drop("shingles"), "row")
        )

        suffix_window = Window.partitionBy("row").orderBy(F.desc("n"), F.desc("hub"))
        ranked = counts.withColumn(
            "rarer", F.col("n_shingles") - F.sum("count").over(suffix_window)
        )
        prefixes = ranked.where(F.col("rarer") <= self._slack())
        by_hub = prefixes.groupBy("row", "doc_id", "n_shingles", "hub")
        hubs = by_hub.agg(F.min("rarer").alias("rarer"))

        bucket = F.floor(F.ln("n_shingles") / (0.01 - math.log(self._threshold)))
        replicated = hubs.withColumn("at_home", F.explode(F.lit([True, False])))
        group_key = F.xxhash64(
            "hub", F.when(F.col("at_home"), bucket).otherwise(bucket - 1)
        )
        with_max_size = replicated.withColumn(
            "largest_partner", self._largest_partner()
        )
        return with_max_size.withColumn("group", group_key).drop("hub")

    def _multiply(
        self, tiles: DataFrame, multiply_fn: Callable, schema: str
    ) -> DataFrame:
        threshold = self._threshold
        return (
            tiles.hint("shuffle_hash")
            .join(self._rows.drop("n_shingles"), "row")
            .groupBy("group", "left", "right")
            .applyInArrow(lambda tile: multiply_fn(tile, threshold), schema)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum doc_id per `JaccardJoin` component.

    Rows with no words or a null doc_id are never treated as near-duplicates. If several rows share
    a retained doc_id, the one whose text sorts first is kept. Retained rows are unchanged.
    """
    components = JaccardJoin(docs, width, threshold).components()
    duplicates = materialize(
        components.where("doc_id != component_id").select("doc_id")
    )
    rank_col = temp_column_name(docs, "rank")
    doc_window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    with_id = docs.where("doc_id IS NOT NULL")
    retained = with_id.join(
        duplicates, with_id["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    ranked = retained.withColumn(rank_col, F.row_number().over(doc_window))
    return (
        ranked.where(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(docs.where("doc_id IS NULL"))
    )


def _shingle_batches(batches: TextBatches, width: int, share: float) -> Iterator[dict]:
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for texts in batches:
        sets = hash_shingles(
            EncodedWords.of(pc.ascii_lower(texts)).hashes(), width
        ).distinct()
        yield {
            "n_shingles": sets.lengths,
            "digest": [xxhash.xxh3_128_digest(row) for row in sets],
            "shingles": sets.where(sets.values <= max_hash).to_lists(),
        }


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    return (
        profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row").alias("row"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
    )


def _expand_set_members(profiles: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = distinct_sets.select(
        "digest", "copies", F.col("doc_id").alias("representative")
    )
    eligible = profiles.where(is_eligible).select("doc_id", "n_shingles", "digest")
    ineligible = profiles.where(~is_eligible)
    singletons = ineligible.selectExpr(
        "doc_id", "n_shingles", "doc_id AS representative"
    )
    members = salted_join(eligible, representatives, "digest", counted_in="copies")
    return members.select(singletons.columns).union(singletons)
