"""Deduplicate repeated line sequences using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is the shortest sequence starting or ending at a line that meets the removal threshold.
Its *fingerprint* is its minimum line hash, with ties going to the last line. Identical windows
select the same line, so a repeated sequence always shares a fingerprint with its earlier copy.

Positions are joined on fingerprint, and each match is extended in both directions to the bounds of
the windows that selected it. Fingerprints can be heavily skewed (e.g. a footer in a third of the
corpus), so positions are regrouped by their surrounding lines instead of being compared pairwise.
Overlapping extensions merge to cover the full repeated sequence.

Headers and footers may be shorter than a window, so individual lines are also counted by hash. A
line that appears in multiple documents is kept only at its first occurrence.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import let, temp_column_name, with_struct_fields
from footfall.llm.texts import TextBatches, map_text_batches
from footfall.operators.joins import salted_join
from footfall.sources.scratch import Scratch, materialize

# `context` holds the line hashes around a fingerprint, which is at index `centre`. Each window
# extends `left` and `right` lines from that index and covers source lines `first` to `last`.
_FINGERPRINTS_SCHEMA = """fingerprints array<struct<
    fingerprint: bigint, context: array<bigint>, centre: int,
    windows: array<struct<`left`: int, `right`: int, first: int, last: int>>
>>"""

# Each non-blank line covers source lines `first` to `last`, including any blank lines after it.
_LINES_SCHEMA = "lines array<struct<hash: bigint, first: int, last: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate lines and line sequences, keeping the first occurrence.

    Lines shared by multiple documents are deduplicated regardless of length. Lines unique to one
    document are removed when the repeated sequence reaches `min_lines` lines or `min_words` words.

    Occurrences are ordered by doc_id, then line number. Comparison ignores leading and trailing
    whitespace. Blank lines are skipped when matching and are removed with the preceding line.
    Every input row is returned with its updated `text` and an `n_lines_removed` column.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null doc_ids sort
    last. Rows with the same doc_id and text are treated as one document and get the same result;
    different texts with the same doc_id are ordered by text hash.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    winnow_fn = partial(_winnow_batches, min_lines=min_lines, min_words=min_words)
    with Scratch(docs.sparkSession, "lines") as scratch:
        hashes_col = map_text_batches(
            "text", winnow_fn, f"{_FINGERPRINTS_SCHEMA}, {_LINES_SCHEMA}"
        ).alias("of")
        winnowed = scratch.table(
            docs.select(_document_key(), hashes_col).select("document", "of.*")
        )
        positions = winnowed.select("document", F.inline("fingerprints"))
        duplicate_fingerprints = scratch.table(
            positions.groupBy("fingerprint").count().where("count > 1")
        )
        matches = salted_join(
            positions, duplicate_fingerprints, "fingerprint", counted_in="count"
        )
        duplicate_runs = _find_duplicate_runs(scratch.table(_extend_matches(matches)))
        duplicate_lines = _find_duplicate_lines(
            winnowed.select("document", F.inline("lines")), scratch
        )
        deletions = materialize(
            _collect_line_numbers(duplicate_runs.unionByName(duplicate_lines))
        )

    key_col = temp_column_name(docs, "document")
    lines_col = temp_column_name(docs, "lines")
    # Deletions scale with the corpus. A shuffle hash join shuffles the texts once and avoids a sort.
    deletions = deletions.toDF(key_col, lines_col).hint("shuffle_hash")
    joined = docs.join(deletions, _document_key() == F.col(key_col), "left")
    return with_struct_fields(joined, _remove_lines(F.col(lines_col))).drop(
        key_col, lines_col
    )


def _document_key() -> Column:
    """Build the composite key used to identify and order documents."""
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("content"),
    ).alias("document")


def _winnow_batches(
    batches: TextBatches, min_lines: int, min_words: int
) -> Iterator[dict]:
    for texts in batches:
        encoded = texts.cast("binary").to_pylist()
        yield {
            "fingerprints": [winnow(text, min_lines, min_words) for text in encoded],
            "lines": [_line_spans(text) for text in encoded],
        }


def _non_blank_lines(text: bytes) -> tuple[list[bytes], list[int], list[int]]:
    """Return the non-blank lines, their hashes, and their line numbers plus an end sentinel."""
    stripped = [line.strip() for line in text.split(b"\n")]
    lines = {line_number: line for line_number, line in enumerate(stripped) if line}
    hashes = [xxhash.xxh3_64_intdigest(line) - 2**63 for line in lines.values()]
    return list(lines.values()), hashes, [*lines, len(stripped)]


def _line_spans(text: bytes) -> list[tuple]:
    _, hashes, line_numbers = _non_blank_lines(text)
    return [
        (digest, start, end - 1)
        for digest, start, end in zip(hashes, line_numbers, line_numbers[1:])
    ]


def winnow(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Return a text's fingerprints, each with its context and the windows that selected it."""
    lines, hashes, line_numbers = _non_blank_lines(text)
    word_counts = [len(line.split(maxsplit=min_words)) for line in lines]

    spans_by_index = defaultdict(list)
    for start, end in _window_bounds(word_counts, min_lines, min_words):
        spans_by_index[min(range(end, start - 1, -1), key=hashes.__getitem__)].append(
            (start, end)
        )

    fingerprints = []
    for index, spans in spans_by_index.items():
        low = min(start for start, _ in spans)
        high = max(end for _, end in spans)
        windows = [
            (index - start, end - index, line_numbers[start], line_numbers[end + 1] - 1)
            for start, end in spans
        ]
        fingerprints.append(
            (hashes[index], hashes[low : high + 1], index - low, windows)
        )
    return fingerprints


def _window_bounds(
    word_counts: list[int], min_lines: int, min_words: int
) -> set[tuple[int, int]]:
    """Return the first and last line index of each window, given per-line word counts."""
    windows = set()
    for anchor in range(len(word_counts)):
        for scan_range in (range(anchor, len(word_counts)), range(anchor, -1, -1)):
            n_words = 0
            for n_lines, index in enumerate(scan_range, start=1):
                n_words += word_counts[index]
                if n_words >= min_words or n_lines == min_lines:
                    windows.add((min(anchor, index), max(anchor, index)))
                    break
    return windows


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match to its full windows. Identical windows share an `extension` hash."""
    left_context = F.slice(
        "context", F.col("centre") - F.col("left") + 1, F.col("left")
    )
    right_context = F.slice("context", F.col("centre") + 2, F.col("right"))
    return matches.select("*", F.inline("windows")).select(
        "document",
        "first",
        "last",
        F.xxhash64(left_context, "fingerprint", right_context).alias("extension"),
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the positions of each line sequence, excluding its first occurrence."""
    position_cols = ["document", "first", "last"]
    first_occurrences = runs.groupBy("extension").agg(
        F.min(F.struct(*position_cols)).alias("at")
    )
    return runs.join(
        first_occurrences.select("at.*"), position_cols, "left_anti"
    ).select(*position_cols)


def _find_duplicate_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the positions of lines shared across documents, excluding first occurrences."""
    position_cols = ["document", "first", "last"]
    line_stats = lines.groupBy("hash").agg(
        F.count("*").alias("count"),
        F.min(F.struct(*position_cols)).alias("at"),
        F.max("document").alias("latest"),
    )
    shared_lines = scratch.table(
        line_stats.where(F.col("at.document") != F.col("latest")).drop("latest")
    )
    occurrences = salted_join(lines, shared_lines, "hash", counted_in="count")
    return occurrences.where(F.struct(*position_cols) != F.col("at")).select(
        *position_cols
    )


def _collect_line_numbers(spans: DataFrame) -> DataFrame:
    """Collect the distinct line numbers covered by each document's spans."""
    lines = spans.select(
        "document", F.explode(F.sequence("first", "last")).alias("line")
    )
    return lines.groupBy("document").agg(F.collect_set("line").alias("lines"))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    deduplicated_text = let(F.split("text", "\n"), join_remaining_lines)
    return F.struct(
        F.when(line_numbers.isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.coalesce(F.array_size(line_numbers), F.lit(0))
        .cast("bigint")
        .alias("n_lines_removed"),
    )
