"""Tests for the quality rules and quality classifier. The low-quality texts are synthetic."""

import random
from statistics import mean

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.boosting import BoostedTrees, BoostingParams
from footfall.llm.quality_classifier import fit_quality_model, score_quality
from footfall.llm.quality_rules import LabelModel, assess_quality, with_text_statistics
from tests.llm.brute_force import base_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    changed_columns,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_low_quality_text(seed: int) -> str:
    return generate_prose(seed, 80).replace(" ", "$$$ | ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_rules_on_sample_match_reference_statistics_and_unseen_labels(spark, sample):
    result = collect_by_id(
        queries.rule_based_quality(spark, sample), *BASE_COLUMNS, "kept"
    )
    texts = stored(sample, "documents")
    labels = stored(sample, "labels", "quality")
    assert {n: row[:-1] for n, row in result.items()} == {
        n: base_statistics(text) for n, text in texts.items()
    }
    assert not any(failed and kept for *_, failed, kept in result.values())
    for label in (0, 1):
        predictions = [
            result[n][-1] for n in labels if labels[n] == label and not result[n][-2]
        ]
        assert mean(kept == label for kept in predictions) > 0.95


def test_rules_handle_edge_case_rows(spark):
    rng, line = random.Random(2), " ".join("abcdefgh")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{line}\n{line}\n{line} \n \n \n#*$%&|<>",
    ]
    texts += [
        f"{generate_prose(1, 15)} {generate_prose(2, n)} {generate_prose(1, 15)}"
        for n in (69, 70)
    ]
    texts += [
        generate_prose(3, 19),
        generate_prose(3, 20),
        generate_prose(4, 30_000) * 2,
        "echo " * 50_000,
    ]
    texts += ["".join(rng.choices(["a ", "b\n", "b\t"], k=40)) for _ in range(30)]
    rows = [*enumerate(texts), (None, "no id"), (8, texts[8])]
    result = assess_quality(with_conflicting_columns(make_documents(spark, rows)))
    expected = [(doc_id, *base_statistics(text)) for doc_id, text in rows]
    assert collect_sorted_rows(result.select("doc_id", *BASE_COLUMNS)) == sort_rows(
        expected
    )
    assert changed_columns(result) == {"n_words", "votes"}


def test_rejection_requires_multiple_rule_violations(spark):
    clean_texts = {n: generate_prose(n, 80) for n in range(60)}
    unpunctuated = {n: generate_prose(n, 80).replace(".", "") for n in range(60, 80)}
    texts = (
        clean_texts
        | unpunctuated
        | {n: make_low_quality_text(n) for n in range(80, 100)}
    )
    result = collect_by_id(
        assess_quality(make_documents(spark, texts)), "votes", "kept"
    )
    assert all(-1 in result[n][0] for n in unpunctuated)
    assert {n for n, (_, kept) in result.items() if kept} == set(range(80))


def test_label_model_recovers_simulated_rule_accuracies(spark):
    sensitivities = (0.95, 0.9, 0.99, 0.7, 0.85)
    specificities = (0.9, 0.7, 0.5, 0.8, 0.95)
    votes_sql = ", ".join(
        f"IF(rand({n + 10}) < 0.3, 0, IF(rand({n + 20}) < IF(is_good, {sensitivity}, 1 - {specificity}), 1, -1))"
        for n, (sensitivity, specificity) in enumerate(
            zip(sensitivities, specificities)
        )
    )
    labels_df = spark.range(0, 50_000, 1, 1).selectExpr("rand(1) < 0.7 AS is_good")
    model = LabelModel.fit(labels_df.selectExpr(f"array({votes_sql}) AS votes"), 5)
    estimates = (model.good_share, *model.right_on_good, *model.right_on_bad)
    assert estimates == pytest.approx((0.7, *sensitivities, *specificities), abs=0.02)


def test_statistics_avoid_python_udfs_and_shuffles_and_split_text_once(spark, sample):
    stats_df = with_text_statistics(spark.read.parquet(f"{sample}/documents.parquet"))
    plan = get_executed_plan(
        stats_df.where("n_words > 5 AND n_lines > 1").select("n_symbols")
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_remove(split") == 1


def test_classifier_held_out_accuracy(spark, sample):
    result = collect_by_id(
        queries.classified_quality(spark, sample), "held_out", "score", "predicted"
    )
    assert result.keys() == stored(sample, "documents").keys()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in result.values()
    )
    labels = stored(sample, "labels", "quality")
    for label in (0, 1):
        held_out_predictions = [
            result[n][2] for n in labels if labels[n] == label and result[n][0]
        ]
        assert mean(predicted == label for predicted in held_out_predictions) > 0.9


def test_classifier_handles_edge_case_rows_with_capped_training_set(spark):
    texts = {
        n: make_low_quality_text(n) if n % 2 else generate_prose(n, 80)
        for n in range(200)
    }
    labels = [(n, 1 - n % 2) for n in texts] + [
        (1, 1),
        (None, 1),
        (2, None),
        (4, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        make_documents(spark, texts), make_labels_df(spark, labels), max_examples=60
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_prose(500, 80)),
        (51, make_low_quality_text(501)),
        (None, generate_prose(1, 200_000)),
    ]
    result = score_quality(
        with_conflicting_columns(make_documents(spark, rows * 2)), model
    )
    scores = collect_by_id(result.select("doc_id", "score").distinct(), "score")
    assert scores[0] == scores[1] and scores[51] < 0.2 < 0.8 < scores[50]
    assert all(0 <= score <= 1 for score in scores.values())
    assert changed_columns(result) == {"score"}


def test_handles_empty_input_and_empty_labels(spark):
    empty_df = make_documents(spark, {})
    single_doc_df = make_documents(spark, {1: "text"})
    assert assess_quality(empty_df).collect() == []
    model = fit_quality_model(single_doc_df, make_labels_df(spark, []))
    assert collect_by_id(score_quality(single_doc_df, model), "score") == {1: 0.5}
    assert score_quality(empty_df, model).collect() == []


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.5)
    trees = BoostedTrees.fit(
        features[:3000], labels[:3000].astype(int), BoostingParams(depth=3)
    )
    probabilities = trees.probability(features[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.97

    def traverse_tree(row, feature, threshold, leaves):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        return leaves[node - len(feature)]

    for row, probability in zip(features[3000:3020], probabilities):
        leaf_sum = sum(
            traverse_tree(row, *tree)
            for tree in zip(trees.feature, trees.threshold, trees.leaves)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-trees.base - leaf_sum)))
