"""Convert raw documents to token ids: python corpus_pipeline.py TABLES OUTPUT

TABLES is a directory with `documents.parquet` and `benchmark.parquet`. Each stage consumes the
previous stage's output. Results are materialized as Parquet on shared storage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns,
regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import configure, get_session
from footfall.functions.text import quoted_name
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.language_id import filter_by_language
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.queries import fit_language_model, read_documents, read_table
from footfall.llm.tokenization import encode_texts, read_model
from footfall.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mainly in one language the model knows.

    If there are no `lang` labels to train on, keep every text with a letter. Does not deduplicate.
    """
    model = fit_language_model(spark, sf_dir)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate shared and consecutive lines, keeping the first, and drop documents left blank.

    Recomputes n_chars. Null and empty texts are kept; duplicate rows are kept or dropped together.
    """
    configure(spark)
    nested_df = docs.select(
        F.struct("*").dropFields("text").alias("row"), "doc_id", "text"
    )
    deduped_df = remove_repeated_lines(nested_df).where(
        r"n_lines_removed = 0 OR text RLIKE '\\S'"
    )
    result_df = deduped_df.select("row.*", "text").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return result_df.select(*map(quoted_name, docs.columns))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest doc_id, from each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity on five-word shingles. Those with no words or no
    doc_id never match and are kept.
    """
    configure(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept; duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, validated by a round-trip decode.

    All rows are kept. Null and empty texts produce no tokens.
    """
    return encode_texts(docs, read_model(configure(spark))).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages and return the token ids of the remaining documents."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
