"""Tests for the topic model's numerical correctness, shuffle volume and storage usage."""

import json
import random
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from footfall.operators import lda
from footfall.plans.comments import dataset
from footfall.plans.community.queries import community_topic_trends
from footfall.plans.community.topics import TopicModel, TopicSettings, build_corpus
from footfall.sources.comments import COMMENT_SCHEMA
from footfall.sources.scratch import Scratch, new_scratch_path
from footfall.streaming.comments import LabelledComments
from footfall.streaming.queries import stream_comment_topics
from tests.builders import comment
from tests.support import collect_sorted_rows

SETTINGS = TopicSettings(topics=2, top_terms=3, max_share=1, passes=6)
TOPIC_VOCABULARIES = [
    ["green", "black", "oolong", "white"],
    ["rook", "pawn", "bishop", "white"],
]


def generate_comments(spark, count: int):
    """Generate comments, each with a unique author and up to 60 words from a single topic."""
    rng = random.Random(1)
    bodies = (
        " ".join(rng.choices(TOPIC_VOCABULARIES[n % 2], k=rng.randint(1, 60)))
        for n in range(count)
    )
    rows = [
        comment(str(n), author=f"user{n}", body=body) for n, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def infer_spark_topic_distributions(
    model: TopicModel, documents: list[list[int]]
) -> np.ndarray:
    vocab_size = len(model.features)
    count_vectors = [
        (Vectors.dense(np.bincount(tokens, minlength=vocab_size)),)
        for tokens in documents
    ]
    inferred_df = model.lda.transform(
        model.spark.createDataFrame(count_vectors, ["counts"])
    )
    return np.array([row.topicDistribution.toArray() for row in inferred_df.collect()])


def list_shuffle_files(spark) -> set[Path]:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = (
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    )
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


@pytest.fixture
def long_comments(spark, tmp_path) -> Path:
    """Write a snapshot of 300 synthetic comments and a stale version, padded to 2.4 MB with random digits."""
    rng = random.Random(1)
    words = [f"word{a}{b}" for a in "abcdef" for b in "abcde"] * 10
    bodies = (f"{word} {''.join(rng.choices('0123456789', k=8000))}" for word in words)
    rows = [comment(str(n), body=body) for n, body in enumerate(bodies)]
    rows.append(rows[0] | {"retrieved_on": 1, "subreddit": "outdated"})
    comments_df = spark.createDataFrame(rows, COMMENT_SCHEMA).coalesce(1)
    comments_df.write.parquet(str(tmp_path / "forum_comments.parquet"))
    return tmp_path


@pytest.fixture
def shuffled(spark, monkeypatch) -> dict[Path, int]:
    """Record the sizes of new shuffle files present after each scratch table write."""
    file_sizes = {}
    existing_files = list_shuffle_files(spark)
    original_table = Scratch.table

    def write_and_record_shuffle_sizes(*args, **kwargs):
        table = original_table(*args, **kwargs)
        for file in list_shuffle_files(spark) - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return table

    monkeypatch.setattr(Scratch, "table", write_and_record_shuffle_sizes)
    return file_sizes


def test_fit_matches_reference_expectation_maximisation(spark, monkeypatch):
    monkeypatch.setattr(lda, "TOKENS_PER_BLOCK", 32)
    monkeypatch.setattr(lda, "TERMS_PER_SLICE", 128)
    rng = random.Random(1)
    documents = [rng.choices(range(300), k=k) for k in [*range(40), *[9] * 40, 500]]
    topic_term_counts = np.random.default_rng(5).gamma(100, size=(3, 300))
    doc_topic_counts = np.zeros((len(documents), 3))
    for _ in range(4):
        term_probs = (topic_term_counts + 0.01) / (topic_term_counts + 0.01).sum(
            axis=1, keepdims=True
        )
        topic_term_counts = 0 * topic_term_counts
        prev_doc_topic_counts = doc_topic_counts
        doc_topic_counts = 0 * doc_topic_counts
        for doc_index, tokens in enumerate(documents):
            for token in tokens:
                weights = term_probs[:, token] * (
                    prev_doc_topic_counts[doc_index] + 0.1
                )
                topic_term_counts[:, token] += weights / weights.sum()
                doc_topic_counts[doc_index] += weights / weights.sum()

    documents_df = spark.createDataFrame(zip([*documents, None]), "tokens array<int>")
    priors = {"document_prior": 1.1, "topic_prior": 1.01}
    fitted_counts = lda.fit_topics(
        documents_df, "tokens", terms=300, topics=3, passes=4, seed=5, **priors
    )
    assert fitted_counts == pytest.approx(topic_term_counts, rel=1e-4)


def test_author_profile_inference_is_vectorized_and_matches_spark_lda(spark, capsys):
    corpus = build_corpus(generate_comments(spark, 200), SETTINGS)
    model = TopicModel.fit(corpus, SETTINGS)
    profiles_df = model.author_profiles(corpus)
    profiles_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("UDF(")) == (1, 0)

    tokens_by_author = dict(corpus.comments.select("author", "tokens").collect())
    rows = profiles_df.collect()
    assert len(rows) == 200
    expected = infer_spark_topic_distributions(
        model, [tokens_by_author[row.author] for row in rows]
    )
    assert np.array([row.shares for row in rows]) == pytest.approx(expected, abs=1e-3)


def test_fit_does_not_retain_term_strings_or_intermediate_data(spark):
    scratch_root = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_markers = set(scratch_root.rglob("_SUCCESS"))
    corpus = build_corpus(generate_comments(spark, 200), SETTINGS)
    [corpus_marker] = set(scratch_root.rglob("_SUCCESS")) - existing_markers
    assert "terms" not in spark.read.parquet(str(corpus_marker.parent)).columns

    existing_files = list_shuffle_files(spark)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    TopicModel.fit(corpus, SETTINGS)
    assert (
        len(
            {
                file.name.split("_")[1]
                for file in list_shuffle_files(spark) - existing_files
            }
        )
        <= 2
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_trends_count_all_comments_regardless_of_ids_and_partitioning(spark):
    def compute_trends(df) -> list:
        corpus = build_corpus(df, SETTINGS)
        return sorted(
            TopicModel.fit(corpus, SETTINGS).community_trends(corpus).collect()
        )

    comments_df = generate_comments(spark, 200)
    baseline_trends = compute_trends(comments_df.coalesce(1))
    repartitioned_trends = compute_trends(
        comments_df.withColumn("id", F.md5("id")).repartition(5, "id")
    )
    assert [row.num_comments for row in baseline_trends + repartitioned_trends] == [
        200
    ] * 4
    expected_shares = [row.share for row in baseline_trends]
    assert [row.share for row in repartitioned_trends] == pytest.approx(
        expected_shares, abs=1e-5
    )


def test_trends_do_not_shuffle_bodies_of_single_version_comments(
    spark, long_comments, shuffled
):
    trends = community_topic_trends(spark, str(long_comments)).collect()
    assert [row.num_comments for row in trends] == [300] * 10
    assert 0 < sum(shuffled.values()) < 200_000


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_latest_stored_versions_are_unaffected_by_bitmap_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(dataset, "BITMAP_WORDS", words)
    rows = [comment(str(n), retrieved_on=5) for n in range(300)]
    rows += [
        comment(str(n), retrieved_on=4 + n % 2 * 2, body="edited") for n in range(30)
    ]
    rows += [rows[40], comment("41", retrieved_on=None)]
    rows += [rows[0] | {"id": None, "retrieved_on": time} for time in (1, 2)]
    comments_df = spark.createDataFrame(rows, COMMENT_SCHEMA)
    latest_rows = collect_sorted_rows(dataset.get_latest_stored_versions(comments_df))
    assert len(latest_rows) == 301 and latest_rows == collect_sorted_rows(
        dataset.get_latest_versions(comments_df)
    )


def test_saved_model_labels_resumed_stream_with_vectorized_inference(
    spark, tmp_path, capsys
):
    input_dir = str(tmp_path / "inbox")
    model_path = str(tmp_path / "model")
    model = TopicModel.fit(
        build_corpus(generate_comments(spark, 200), SETTINGS), SETTINGS
    )
    model.save(model_path)
    labelled_comments = LabelledComments(spark, str(tmp_path / "labelled"))
    bodies = [None, "[deleted]", "unheard", "Green GREEN unheard rook", "", "pawn"]
    lines = [
        (n, json.dumps({"id": "a", "body": body})) for n, body in enumerate(bodies)
    ]
    for batch in (lines[:3], lines[3:]):
        batch_df = spark.createDataFrame(batch, "line_id bigint, line string")
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
        query = labelled_comments.start(input_dir, model_path)
        query.awaitTermination()
    query.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out

    rows = sorted(labelled_comments.read().collect())
    assert [row.known_terms for row in rows] == [0, 0, 0, 3, 0, 1]
    assert {row[3:] for row in rows if not row.known_terms} == {(None, None, None)}
    green_id, rook_id, pawn_id = map(model.features.index, ("green", "rook", "pawn"))
    expected = infer_spark_topic_distributions(
        model, [[green_id, green_id, rook_id], [pawn_id]]
    )
    assert np.array([rows[3].shares, rows[5].shares]) == pytest.approx(
        expected, abs=1e-3
    )


def test_stream_labelling_does_not_shuffle_stored_bodies_or_retain_corpus(
    spark, long_comments, shuffled
):
    lines = [
        (n, "a.json", json.dumps({"id": "a", "body": "wordab " * n})) for n in range(4)
    ]
    batch_df = spark.createDataFrame(
        lines, "line_id bigint, src_file string, line string"
    )
    batch_df.coalesce(1).write.parquet(str(long_comments / "comment_lines.parquet"))
    scratch_root = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_files = set(scratch_root.rglob("*.parquet"))

    labelled_df = stream_comment_topics(spark, str(long_comments))
    assert collect_sorted_rows(labelled_df.select("line_id", "known_terms")) == [
        (n, n) for n in range(4)
    ]
    assert 0 < sum(shuffled.values()) < 200_000
    new_files = set(scratch_root.rglob("*.parquet")) - existing_files
    assert new_files and not any(
        "tokens" in pq.read_schema(file).names for file in new_files
    )
