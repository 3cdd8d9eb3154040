"""Quality filtering by weak supervision.

Each rule votes a document good or bad, or abstains. No labels are required:
expectation-maximisation (EM) estimates each rule's accuracy on good and bad documents from the
agreement between rules (Dawid and Skene, 1979). Documents are then classified by their posterior
probability of being good, so one unreliable rule cannot reject a document, as it could if every
rule had to pass.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import let, with_struct_fields
from footfall.session import cached
from footfall.sources.scratch import materialize

# Hard filters: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

# Patterns counted in the full text. In Java regex, \s is ASCII whitespace: \x20 and \x09 to \x0D.
_WORD_PATTERNS = {
    "n_letterless_words": r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)",
    "n_function_words": r"\s\p{Ll}{1,3}+(?=\s)",
    "n_sentence_ends": r"[.!?](?!\S)",
}

# The most common characters are stripped first, so the character patterns scan much less text.
_COMMON_CHARACTERS = "[a-z ]+"
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
}


@dataclass(frozen=True)
class Rule:
    """A labelling rule that votes good when `measure` is within `usual`, bad outside `tolerated`.

    `measure` is a SQL expression over the columns added by `with_text_statistics`. The rule
    abstains when the value is null, or is within `tolerated` but outside `usual`.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        is_usual = value.between(*self.usual)
        is_tolerated = value.between(*self.tolerated)
        return F.when(is_usual, 1).when(~is_tolerated, -1).otherwise(0)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.05),
        (0, 0.2),
    ),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", (0, 0.1), (0, 0.2)),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.15), (0, 0.4)),
    Rule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.2)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (3, 10)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    Rule(
        "repeated_windows", "try_divide(n_repeat_words, n_words)", (0, 0.05), (0, 0.2)
    ),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.7, 1),
    ),
    Rule(
        "function_words",
        "try_divide(n_function_words, n_words)",
        (0.12, 0.6),
        (0.05, 0.8),
    ),
    Rule(
        "sentences", "try_divide(n_sentence_ends, n_words)", (0.02, 0.3), (0.005, 0.5)
    ),
)


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model on all documents and use it to classify each one.

    Replaces `text` with its statistics, `votes` (1, 0 or -1 per rule), the posterior `probability`
    of being good, `base_failed` (too short or too repetitive) and `kept`. Null and empty texts have
    no words, so they fail and are not kept. Duplicate rows each contribute to the fit and get the
    same result. The `min_probability` threshold is inclusive.
    """
    text_stats = materialize(with_text_statistics(docs).drop("text"))
    votes_df = text_stats.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    scored = votes_df.withColumns(
        {
            "probability": LabelModel.fit(votes_df, len(rules)).probability(),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )
    is_likely_good = F.col("probability") >= min_probability
    return scored.withColumn("kept", ~F.col("base_failed") & is_likely_good)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add document-level count columns, all of which are 0 for null text.

    Words are split on ASCII whitespace, and blank lines are ignored. `word_chars` counts the code
    points in words, `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by any occurrence of a repeated n-gram.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_distinct_words": _count_distinct(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - _count_distinct(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        for source, patterns in (
            (parts["rare"], _CHARACTER_PATTERNS),
            (text, _WORD_PATTERNS),
        ):
            counts |= {
                name: F.regexp_count(source, F.lit(pattern))
                for name, pattern in patterns.items()
            }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parts = F.struct(
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, _COMMON_CHARACTERS, "").alias("rare"),
    )
    # The explode acts as an optimizer barrier, so downstream filters do not recompute the counts.
    return with_struct_fields(
        docs, F.explode(F.transform(F.array(parts), compute_statistics))
    )


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return _window_struct(ngram, start)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _find_repeat_starts(F.transform(hashes, _window_struct))
        starts = _find_repeat_starts(F.transform(candidate_starts, build_ngram))
        has_repeats = _count_distinct(hashes) < F.size(hashes)
        return F.when(has_repeats, let(starts, _count_covered_words)).otherwise(0)

    return let(_window_hashes(words), count_from_hashes)


def _window_hashes(words: Column) -> Column:
    """Hash each n-gram by repeatedly combining the hashes of spans that double in length."""

    def make_pair_hasher(step: int) -> Callable[[Column], Column]:
        return lambda values: F.transform(
            values, lambda x, i: F.hash(x, F.get(values, i + step))
        )

    hashes, width = words, 1
    while step := min(width, WINDOW_WORDS - width):
        hashes = let(hashes, make_pair_hasher(step))
        width = width + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def _window_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _find_repeat_starts(windows: Column) -> Column:
    def select_duplicates(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_windows, index + offset)["key"] for offset in (-1, 1)
            )
            return (window["key"] == prev_key) | (window["key"] == next_key)

        return F.filter(sorted_windows, has_duplicate)

    return F.sort_array(let(F.sort_array(windows), select_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_non_overlapping), F.lit(0), lambda total, n: total + n
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the class prior and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    # Initial estimates: good text rarely violates a rule, and bad text violates only some. They
    # also act as a prior with a small pseudo-count, which keeps the estimates away from 0 and 1.
    GUESS = (0.8, 0.99, 0.3)
    GUESS_WEIGHT = 10

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        n_rules: int,
        max_iter: int = 50,
        tolerance: float = 1e-3,
    ) -> Self:
        """Fit the model to the `votes` column using EM.

        The input is scanned once. Iterations run on the counts of distinct vote patterns, of which
        there are at most `3 ** n_rules`.
        """
        class_prior, good_accuracy, bad_accuracy = cls.GUESS
        model = cls(class_prior, (good_accuracy,) * n_rules, (bad_accuracy,) * n_rules)
        with cached(
            materialize(votes_df.groupBy("votes").count()).coalesce(1)
        ) as vote_counts:
            for _ in range(max_iter):
                model, prev_model = model._improved(vote_counts), model
                if math.dist(model._estimates(), prev_model._estimates()) < tolerance:
                    break
        return model

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its `votes`."""
        log_odds_terms = [repr(math.log(self.good_share / (1 - self.good_share)))]
        for rule_index, (good_accuracy, bad_accuracy) in enumerate(
            zip(self.right_on_good, self.right_on_bad)
        ):
            # Ignore rules that are no better than chance instead of inverting their votes.
            if good_accuracy + bad_accuracy > 1:
                good_weight = math.log(good_accuracy / (1 - bad_accuracy))
                bad_weight = math.log((1 - good_accuracy) / bad_accuracy)
                log_odds_terms.append(
                    f"decode(votes[{rule_index}], 1, {good_weight!r}D, -1, {bad_weight!r}D, 0D)"
                )
        return F.expr(f"round(1 / (1 + exp(-({' + '.join(log_odds_terms)}))), 9)")

    def _estimates(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad

    def _improved(self, vote_counts: DataFrame) -> Self:
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
        expected_good = self.probability() * F.col("count")
        expected_counts = vote_counts.withColumn("good", expected_good).withColumn(
            "bad", F.expr("count - good")
        )

        def build_rate_sql(numerator: str, denominator: str, prior: float) -> str:
            pseudo_count = self.GUESS_WEIGHT
            return f"(nvl(sum({numerator}), 0) + {pseudo_count * prior}) / (nvl(sum({denominator}), 0) + {pseudo_count})"

        def build_accuracies_sql(
            weight_col: str, correct_vote: int, prior: float
        ) -> str:
            rates = (
                build_rate_sql(
                    f"{weight_col} * int(votes[{i}] = {correct_vote})",
                    f"{weight_col} * abs(votes[{i}])",
                    prior,
                )
                for i in range(len(self.right_on_good))
            )
            return f"array({', '.join(rates)})"

        class_prior, good_accuracy, bad_accuracy = self.GUESS
        [(class_prior, good_accuracy, bad_accuracy)] = expected_counts.selectExpr(
            build_rate_sql("good", "good + bad", class_prior),
            build_accuracies_sql("good", 1, good_accuracy),
            build_accuracies_sql("bad", -1, bad_accuracy),
        ).collect()
        return LabelModel(class_prior, tuple(good_accuracy), tuple(bad_accuracy))
