"""Tests for the pipeline stages from documents to tokens. The injected documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from footfall.llm.__main__ import main
from footfall.llm.tokenization import decode_tokens, read_model
from footfall.sources.scratch import materialize
from tests.llm.corpora import (
    collect_by_id,
    changed_columns,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
QUESTION = generate_prose(100, 15)
PASSAGE = generate_prose(101, 60)


def write_tables(data_dir, rows: list[tuple], lang: str | None = "en") -> str:
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_prose(n, 120) for n in range(8)} | {
        8: f"{PASSAGE}\n{generate_prose(8, 30_000)}"
    }
    clean_texts |= {None: generate_prose(50, 40)}
    dropped_by_stage = {
        "language_id": {20: None, 21: "", 22: "12 34"},
        "line_dedup": {23: clean_texts[0]},
        "jaccard_join": {24: f"{clean_texts[1]} extra"},
        "decontamination": {25: f"{generate_prose(25, 99)} {QUESTION.upper()}"},
        "sentencepiece": {},
    }
    texts = clean_texts | {9: f"{generate_prose(9, 99)}\n{PASSAGE}"}
    for stage_texts in dropped_by_stage.values():
        texts |= stage_texts
    data_dir = write_tables(tmp_path, [*texts.items(), (2, clean_texts[2])])
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))

    remaining_ids = set(texts)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes and changed_columns(docs) == set()
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= dropped_by_stage[name].keys()
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids

    expected = {
        n: (text, len(text))
        for n, text in (clean_texts | {9: generate_prose(9, 99)}).items()
    }
    assert (
        collect_by_id(decode_tokens(docs, read_model(spark)), "text", "n_chars")
        == expected
    )


def test_language_filter_drops_only_non_alphabetic_texts_when_unlabeled(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, [(1, "words"), (2, "12"), (3, None)], lang=None)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert collect_by_id(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir), "text"
    ) == {1: "words"}


def test_cli_runs_single_operator(spark, tmp_path):
    data_dir = write_tables(tmp_path, [(1, QUESTION), (2, PASSAGE)])
    main(["benchmark_contamination", data_dir, f"{data_dir}/result"])
    assert collect_by_id(spark.read.parquet(f"{data_dir}/result"), "contaminated") == {
        1: True,
        2: False,
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
