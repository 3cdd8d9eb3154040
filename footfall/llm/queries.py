"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`files` (path, text), `labels` (doc_id, quality) and `benchmark` (item_id, text). Each query
requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_contamination
from footfall.llm.html_extraction import extract_main_text
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.language_id import LanguageModel, identify_languages
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.quality_classifier import fit_quality_model, score_quality
from footfall.llm.quality_rules import assess_quality
from footfall.llm.sharding import Shard, ShardTree, assign_shards
from footfall.llm.tokenization import encode_texts, read_model
from footfall.operators.sizing import repartition_if_small
from footfall.session import configure

N_SHARDS = 40

# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# Documents scoring at or above this threshold are classified as good.
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{table_name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from all model training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )


def fit_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train a language identification model on all documents outside the holdout set."""
    return LanguageModel.fit(read_documents(spark, folder).where(~is_held_out()))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents and longer line sequences within each document."""
    docs = remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's license from its text, falling back to the nearest directory with one."""
    return scan_licenses(read_table(spark, folder, "files"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after adding a 41st."""
    tree = ShardTree.even(N_SHARDS)
    expanded_tree = tree.grown(
        Shard(N_SHARDS, tree.shards[-1].region, tree.shards[-1].rack)
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = expanded_tree.shard_of(F.col("doc_id")).alias("grown_shard")
    return assign_shards(docs, tree).select(
        *docs.columns, "shard", "slot", rebalanced_shard
    )


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter result."""
    return assess_quality(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = repartition_if_small(read_table(spark, folder, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted primary language, its score, and per-span languages."""
    docs = identify_languages(
        read_documents(spark, folder), fit_language_model(spark, folder)
    )
    return docs.select("doc_id", is_held_out(), "lang_pred", "score", "spans")


def document_tokens(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids with parity and round-trip check results."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return encode_texts(docs, read_model(spark, model_path)).drop("text")


def classified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with boosted trees trained on labels outside the holdout set."""
    docs = read_documents(spark, folder)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (85% Jaccard similarity on 4-word shingles)."""
    return JaccardJoin(
        read_documents(spark, folder), width=4, threshold=0.85
    ).components()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and a summary of matched items."""
    docs = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return docs.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        *("contaminated", "passages"),
    )
