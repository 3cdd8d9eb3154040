"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenised into words: A to Z are lower-cased, and any non-alphanumeric ASCII character
is a separator. A passage consists of *windows*, the word n-grams of a benchmark item. One automaton
built from the benchmark finds all of them in a single pass over a text.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import temp_column_name, with_struct_fields
from footfall.llm.passage_matcher import PassageMatcher
from footfall.llm.texts import TextBatches, map_text_batches, readable
from footfall.sources.scratch import materialize

# Bytes of benchmark text per automaton. A task needs about 60 times as much memory.
AUTOMATON_BYTES = 4 << 20

# A passage spans words [`first_word`, `end_word`) and code points [`start`, `end`).
_PASSAGES_TYPE = "array<struct<first_word: int, end_word: int, start: int, `end`: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against a benchmark of `item_id` and text `fields`.

    Fields, such as a question and its answer, are matched separately. A field with fewer than
    `window` words must match in full. Adds `n_words`, `passages` (merged matches, with offsets into
    the original text), `n_hit` (matched word count), the sorted `item_ids` and `contaminated`.

    Null and empty texts on either side have no words and match nothing. Duplicate items count
    once, items without an id produce passages but are omitted from `item_ids`, and duplicate
    documents each get a result. The benchmark's size is checked before it is sent to the tasks:
    above `automaton_bytes` it is hash-partitioned into parts of about that size, one scan per part.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = F.explode(F.array(*map(readable, fields))).alias("text")
    items = benchmark.select("item_id", texts)
    [(total_bytes,)] = items.agg(F.sum(F.octet_length("text"))).collect()
    n_parts = 1 + (total_bytes or 0) // automaton_bytes
    if n_parts == 1:
        scanned = with_struct_fields(docs, _scan_for_matches(items, window))
    else:
        part_id = F.pmod(F.xxhash64("item_id", "text"), n_parts)
        scanned = _scan_in_parts(
            docs, (items.where(part_id == n) for n in range(n_parts)), window
        )

    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, hit: acc + hit["end_word"] - hit["first_word"],
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": F.size("passages") > 0})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the rest unchanged."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    scanned = find_contamination(packed, benchmark, **options)
    return scanned.where("NOT contaminated").select("row.*")


def _scan_for_matches(items: DataFrame, window: int) -> Column:
    id_type = items.schema["item_id"].dataType.simpleString()
    scan_fn = partial(
        _scan_batches, items=list(map(tuple, items.distinct().collect())), window=window
    )
    result_schema = (
        f"n_words bigint, passages {_PASSAGES_TYPE}, item_ids array<{id_type}>"
    )
    return map_text_batches("text", scan_fn, result_schema)


def _scan_in_parts(
    docs: DataFrame, parts: Iterator[DataFrame], window: int
) -> DataFrame:
    """Scan for the first part and merge in the other parts' materialized matches by text digest."""
    first_part = next(parts)
    digest = F.sha2("text", 256)
    scans = (
        docs.select(digest.alias("digest"), _scan_for_matches(part, window).alias("of"))
        for part in parts
    )
    hits = [materialize(scan.where("size(of.passages) > 0")) for scan in scans]
    hits_by_digest = (
        reduce(DataFrame.union, hits).groupBy("digest").agg(F.collect_set("of"))
    )

    join_key = temp_column_name(docs, "digest")
    hits_col = temp_column_name(docs, "others")
    scanned = with_struct_fields(docs, _scan_for_matches(first_part, window))
    joined = scanned.join(
        hits_by_digest.toDF(join_key, hits_col), digest == F.col(join_key), "left"
    )

    def union_parts(field: str) -> Column:
        combined = F.array_union(field, F.flatten(F.col(hits_col)[field]))
        return F.sort_array(F.coalesce(combined, field))

    merged = {
        "passages": _merge_passages(union_parts("passages")),
        "item_ids": union_parts("item_ids"),
    }
    return joined.withColumns(merged).drop(join_key, hits_col)


def _merge_passages(sorted_passages: Column) -> Column:
    """Merge overlapping or adjacent passages in a sorted array."""

    def merge_or_append(acc: Column, passage: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for end_field in ("end_word", "end"):
            extended = extended.withField(
                end_field, F.greatest(last[end_field], passage[end_field])
            )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        should_merge = passage["first_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, passage))

    return F.aggregate(sorted_passages, F.array().cast(_PASSAGES_TYPE), merge_or_append)


def _scan_batches(
    batches: TextBatches, items: list[tuple], window: int
) -> Iterator[dict]:
    matcher = PassageMatcher(items, window)
    for texts in batches:
        results = map(matcher.scan, texts.cast("binary").to_pylist())
        yield dict(zip(("n_words", "passages", "item_ids"), zip(*results)))
