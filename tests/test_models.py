"""ML models recover synthetic structure and outperform their baselines on held-out comments."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import mean

import pytest

from footfall.plans.comments.dataset import get_latest_versions
from footfall.plans.comments.sql import DELIVERED
from footfall.plans.community import live_threads, queries, recommend, replies, topics
from footfall.plans.community.analyses import topic_profiles
from footfall.plans.community.sql import CREATED, STEPS
from footfall.plans.community.topics import TopicModel, TopicSettings, build_corpus
from footfall.plans.weblog.journeys import flag_suspected_crawlers, parse_page_views
from footfall.plans.weblog.queries import crawler_detection
from footfall.sources.comments import COMMENT_SCHEMA
from footfall.sources.snapshot import Snapshot
from footfall.streaming.queries import stream_comment_topics
from tests.builders import comment, epoch
from tests.support import get_data_folder, fetch_rows, collect_sorted_rows


def table(spark, rows: list[dict]):
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def load_latest_comments(spark, folder: str):
    return get_latest_versions(Snapshot(spark, folder).table("forum_comments"))


def group_recommendations_by_author(
    recommendations_df, item_col: str
) -> dict[str, list]:
    by_author = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        by_author[row.author].append(row)
    for rows in by_author.values():
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        affinities = [row.affinity for row in rows]
        assert affinities == sorted(affinities, reverse=True)
    return {
        author: [row[item_col] for row in rows] for author, rows in by_author.items()
    }


@pytest.fixture(scope="module")
def modelled(sample) -> list[tuple]:
    """Return (author, community, year, terms) for each comment with in-vocabulary terms."""
    rows = fetch_rows(
        sample,
        rf"""{STEPS} SELECT nullif(author, '[deleted]'), subreddit, year({CREATED}),
                            list_distinct(regexp_extract_all(lower(body), '\p{{L}}{{3,}}'))
             FROM latest WHERE body != '[deleted]'""",
    )
    doc_freq = Counter(term for *_, terms in rows for term in terms)
    vocabulary = {
        term for term, count in doc_freq.items() if 5 <= count <= len(rows) / 20
    }
    return [
        (*row[:3], terms) for row in rows if (terms := vocabulary.intersection(row[3]))
    ]


def share_of_groups_with_top_term_lift(
    documents, groups: dict, top_terms: dict
) -> float:
    def match_rate(rows, terms):
        return mean(not row[3].isdisjoint(terms) for row in rows)

    large_groups = {key: rows for key, rows in groups.items() if len(rows) >= 30}
    return mean(
        match_rate(rows, top_terms[key]) > match_rate(documents, top_terms[key])
        for key, rows in large_groups.items()
    )


def test_topic_terms_co_occur(spark, sample, modelled):
    doc_ids_by_term = defaultdict(set)
    for doc_id, row in enumerate(modelled):
        for term in row[3]:
            doc_ids_by_term[term].add(doc_id)
    rows = collect_sorted_rows(queries.comment_topic_model(spark, sample))
    assert [row[:2] for row in rows] == list(product(range(10), range(1, 11)))
    assert len({row[2] for row in rows}) >= 60
    co_occurs = []
    for topic in range(10):
        _, _, terms, weights = zip(*rows[10 * topic : 10 * topic + 10])
        assert list(weights) == sorted(weights, reverse=True)
        assert 0 < weights[-1] < sum(weights) <= 1
        co_occurs += [
            len(a & b) * len(modelled) >= 2 * len(a) * len(b) > 0
            for a, b in combinations((doc_ids_by_term[term] for term in terms), 2)
        ]
    assert mean(co_occurs) >= 0.4


def test_communities_use_dominant_topic_terms(spark, sample, modelled):
    groups = defaultdict(list)
    trends = defaultdict(list)
    for row in modelled:
        if None not in row[1:3]:
            groups[row[1:3]].append(row)
    for row in queries.community_topic_trends(spark, sample).collect():
        trends[row[:2]].append(row)
    assert trends.keys() == groups.keys()
    for key, rows in trends.items():
        assert sorted(row[2:4] for row in rows) == [
            (n, len(groups[key])) for n in range(10)
        ]
        assert sum(row.share for row in rows) == pytest.approx(1)
    top_terms = {
        key: max(rows, key=lambda row: row.share).top_terms
        for key, rows in trends.items()
    }
    assert share_of_groups_with_top_term_lift(modelled, groups, top_terms) >= 0.75


def test_authors_use_dominant_topic_terms(spark, sample, modelled):
    groups = defaultdict(list)
    for row in modelled:
        if row[0] is not None:
            groups[row[0]].append(row)
    profiles = queries.author_topic_profiles(spark, sample).collect()
    assert {row[:2] for row in profiles} == {
        (author, len(rows)) for author, rows in groups.items()
    }
    for row in profiles:
        assert sum(row.shares) == pytest.approx(1)
        assert row.topic == row.shares.index(max(row.shares))
    top_terms = {row.author: row.top_terms for row in profiles}
    assert share_of_groups_with_top_term_lift(modelled, groups, top_terms) >= 0.75


def test_trends_and_profiles_recover_synthetic_topics_from_dirty_data(spark):
    tea = {"author": "ann", "subreddit": "tea", "body": "Green black oolong!"}
    chess = {"author": "bob", "subreddit": "chess", "body": "rook pawn bishop"}
    edge_cases = [
        chess | {"author": "[deleted]", "subreddit": None},
        chess | {"author": None, "created_utc": "soon"},
        *(tea | {"body": body} for body in (None, "", "[deleted]", "unheard")),
    ]
    rows = [
        comment(str(n), **fields)
        for n, fields in enumerate([tea] * 30 + [chess] * 20 + edge_cases)
    ]
    superseded = rows[0] | chess | {"retrieved_on": 1}
    settings = TopicSettings(topics=2, top_terms=3, max_share=1)
    corpus = build_corpus(
        get_latest_versions(table(spark, [*rows, rows[0], superseded])), settings
    )
    model = TopicModel.fit(corpus, settings)

    tea_terms = ["black", "green", "oolong"]
    chess_terms = ["bishop", "pawn", "rook"]
    columns = ["num_comments", "array_sort(top_terms)"]
    dominant_df = (
        model.community_trends(corpus)
        .where("share > 0.75")
        .selectExpr("subreddit", *columns)
    )
    assert collect_sorted_rows(dominant_df) == [
        ("chess", 20, chess_terms),
        ("tea", 30, tea_terms),
    ]
    profiles_df = model.author_profiles(corpus).selectExpr("author", *columns)
    assert collect_sorted_rows(profiles_df) == [
        ("ann", 30, tea_terms),
        ("bob", 20, chess_terms),
    ]


def test_topic_model_covers_vocabulary_and_loads_without_refitting(
    spark, tmp_path, monkeypatch
):
    bodies = ["green black oolong"] * 30 + ["rook pawn bishop"] * 30
    bodies += ["seldom"] * 5 + ["once", None]
    comments_df = table(
        spark, [comment(str(n), body=body) for n, body in enumerate(bodies)]
    )
    settings = TopicSettings(topics=2, top_terms=3, max_share=1)
    corpus = build_corpus(comments_df, settings)
    assert (corpus.comments.count(), len(corpus.features)) == (65, 7)

    model = TopicModel.fit(corpus, settings)
    assert model.lda.topicsMatrix().toArray().sum() == pytest.approx(60 * 3 + 5)
    top_terms = sorted(
        sorted(term for term, _ in terms) for terms in model.leading_terms()
    )
    assert top_terms == [["bishop", "pawn", "rook"], ["black", "green", "oolong"]]
    model.save(str(tmp_path))
    loaded_model = TopicModel.load(spark, str(tmp_path))
    assert [
        terms[:3] for terms in loaded_model.leading_terms()
    ] == model.leading_terms()

    monkeypatch.delattr(TopicModel, "fit")
    assert [row[:2] for row in topic_profiles(comments_df, loaded_model).collect()] == [
        ("ann", 65)
    ]
    monkeypatch.setattr(topics, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        build_corpus(comments_df, settings)


def test_streamed_comments_are_labelled_with_matching_topics(spark, sample, modelled):
    vocabulary = set().union(*(row[3] for row in modelled))
    tokens_sql = r"coalesce(regexp_extract_all(lower(nullif(body, '[deleted]')), '\p{L}{3,}'), [])"
    terms_by_line = dict(
        fetch_rows(sample, f"SELECT line_id, {tokens_sql} FROM ({DELIVERED})")
    )
    rows = stream_comment_topics(spark, sample).collect()
    known_counts = {
        line_id: sum(term in vocabulary for term in terms)
        for line_id, terms in terms_by_line.items()
    }
    assert sorted((row.line_id, row.known_terms) for row in rows) == sorted(
        known_counts.items()
    )
    assert all(row[3:] == (None, None, None) for row in rows if not row.known_terms)

    labelled = [row for row in rows if row.known_terms]
    for row in labelled:
        assert sum(row.shares) == pytest.approx(1)
        assert row.topic == row.shares.index(max(row.shares))

    def match_rate(pairs) -> float:
        return mean(
            not set(other.top_terms).isdisjoint(terms_by_line[row.line_id])
            for row, other in pairs
        )

    assert match_rate(zip(labelled, labelled)) >= 3 * match_rate(
        product(labelled, labelled)
    )


def test_reply_model_outperforms_constant_baseline(spark, sample):
    labels = fetch_rows(
        sample,
        f"{STEPS} SELECT id, year({CREATED}), id IN (SELECT parent FROM links) FROM latest",
    )
    base_rate = mean(answered for _, year, answered in labels if year and year < 2015)
    test_labels = {
        id: answered for id, year, answered in labels if year and year >= 2015
    }

    result = replies.backtest(
        replies.with_features(load_latest_comments(spark, sample))
    )
    rows = result.predictions.collect()
    assert sorted(row[:2] for row in rows) == sorted(test_labels.items())
    loss = mean(-math.log(prob if answered else 1 - prob) for _, answered, prob in rows)
    baseline_loss = mean(
        -math.log(base_rate if label else 1 - base_rate)
        for label in test_labels.values()
    )
    assert (result.log_loss, result.baseline_log_loss) == pytest.approx(
        (loss, baseline_loss)
    )
    assert loss <= 0.97 * baseline_loss


def test_crawler_model_outperforms_fixed_thresholds_on_held_out_visitors(spark):
    folder = get_data_folder("sf0.1")
    latest_verdicts_sql = """SELECT ip1, agent, max_by(judged_as, review_id) FROM visitor_reviews
                WHERE judged_as IN ('crawler', 'person') GROUP BY ALL"""
    verdicts = {row[:2]: row[2] for row in fetch_rows(folder, latest_verdicts_sql)}
    rows = crawler_detection(spark, folder).collect()
    assert all(row.verdict == verdicts.get(row[:2]) for row in rows)

    snapshot = Snapshot(spark, folder)
    views_df = parse_page_views(
        snapshot.table("access_lines").union(snapshot.table("portal_lines"))
    )
    baseline = {row[:2]: row for row in flag_suspected_crawlers(views_df).collect()}
    assert sorted(row[:3] for row in rows) == sorted(
        row[:3] for row in baseline.values()
    )
    test_set = [
        (row, row.verdict == "crawler") for row in rows if row.held_out and row.verdict
    ]
    error_rate = mean((row.probability >= 0.5) != label for row, label in test_set)
    assert error_rate < 0.8 * mean(
        baseline[row[:2]].is_suspect != label for row, label in test_set
    )


def test_reply_model_handles_nulls_and_empty_training_set(spark):
    null_row = dict.fromkeys(comment("")) | {
        "retrieved_on": 1,
        "created_utc": epoch("2015-01-01"),
    }
    rows = [null_row | {"id": "a"}, null_row | {"id": "b", "parent_id": "t1_a"}]
    predictions_df = replies.backtest(
        replies.with_features(table(spark, rows))
    ).predictions
    assert collect_sorted_rows(predictions_df) == [("a", True, 0.5), ("b", False, 0.5)]


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_community_recommendations(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for author, subreddit, year in fetch_rows(
        folder,
        f"""{STEPS} SELECT author, subreddit, year({CREATED}) AS year FROM latest
            WHERE author != '[deleted]' AND subreddit NOTNULL AND year NOTNULL""",
    ):
        (train if year < 2015 else holdout)[author].add(subreddit)
    member_counts = Counter(subreddit for seen in train.values() for subreddit in seen)
    by_popularity = sorted(member_counts, key=lambda name: (-member_counts[name], name))
    unseen = {
        author: [name for name in by_popularity if name not in seen]
        for author, seen in train.items()
    }

    recommendations_df, rates = recommend.backtest(load_latest_comments(spark, folder))
    recommended = group_recommendations_by_author(recommendations_df, "subreddit")
    assert recommended.keys() == {author for author, names in unseen.items() if names}
    for author, names in recommended.items():
        assert (
            len(set(names) & set(unseen[author]))
            == len(names)
            == min(10, len(unseen[author]))
        )
    assert rates == recommend.HitRates(
        testable=sum(
            not holdout[author].isdisjoint(names) for author, names in unseen.items()
        ),
        hits=sum(
            not holdout[author].isdisjoint(names)
            for author, names in recommended.items()
        ),
        baseline_hits=sum(
            not holdout[author].isdisjoint(unseen[author][:10]) for author in unseen
        ),
    )
    if snapshot == "sample":
        assert rates.hits > 1.5 * rates.baseline_hits


def test_thread_recommendations_match_brute_force_scoring(spark):
    rng, now = random.Random(8), 1_400_000_000
    rows = []
    for n in range(400):
        thread = rng.randrange(40)
        age = rng.randrange(-9000, 3 * live_threads.LIVE_SECONDS)
        author = rng.choice([None, "[deleted]", *(f"u{a}" for a in range(25))])
        fields = {
            "link_id": f"t3_{thread}",
            "subreddit": [None, "a", "b", "c"][thread % 4],
        }
        rows.append(
            comment(
                str(n), author=author, created_utc=str(now - age), age=age, **fields
            )
        )
    history = [row for row in rows if row["age"] >= 0]
    activity = Counter()
    subreddits = {row["link_id"]: row["subreddit"] for row in rows}
    for row in history:
        if row["age"] <= live_threads.LIVE_SECONDS:
            activity[row["link_id"]] += 0.5 ** (
                row["age"] / live_threads.HALF_LIFE_SECONDS
            )

    def get_top_threads(author):
        author_rows = [row for row in history if row["author"] == author]

        def score_interest(thread):
            subreddit_share = (
                mean(row["subreddit"] == subreddits[thread] for row in author_rows)
                if subreddits[thread]
                else 0
            )
            has_commented = any(row["link_id"] == thread for row in author_rows)
            return max(has_commented, subreddit_share, live_threads.DEFAULT_INTEREST)

        return sorted(
            activity,
            key=lambda thread: (-activity[thread] * score_interest(thread), thread),
        )[:3]

    recommended = group_recommendations_by_author(
        live_threads.recommend_threads(table(spark, rows), now, 3), "link_id"
    )
    assert recommended == {
        f"u{author}": get_top_threads(f"u{author}") for author in range(25)
    }


def test_thread_recommendations_outperform_popularity_baseline_in_backtest(spark):
    """Use the larger sample, as the smaller one has almost no concurrently active threads."""
    rows = queries.thread_recommendation_backtest(
        spark, get_data_folder("sf0.1")
    ).collect()
    _, authors, hits, baseline_hits = zip(*rows)
    assert len(rows) >= 5
    assert sum(authors) >= sum(hits) > sum(baseline_hits)


def test_backtest_does_not_leak_data_after_cutoff(spark):
    before = [("ann", "quiet"), ("bob", "busy"), ("bob", "busy"), ("cy", "busy")]
    after = [
        ("ann", "quiet"),
        ("bob", "busy"),
        ("cy", "quiet"),
        ("new", "busy"),
        ("bob", "unborn"),
    ]
    rows = [
        comment(
            f"{time}-{n}",
            author=author,
            link_id=thread,
            subreddit=thread,
            created_utc=time,
        )
        for time, pairs in (("1000", before), ("1001", after))
        for n, (author, thread) in enumerate(pairs)
    ]
    result_df = live_threads.backtest(table(spark, rows), [999, 1000, 1001], count=1)
    assert [row[1:] for row in result_df.collect()] == [(3, 2, 1)]


def test_thread_recommendations_ignore_future_timestamps(spark, awkward):
    threads = {
        row.link_id for row in queries.thread_recommendations(spark, awkward).collect()
    }
    assert threads == {"t3_x"}
