"""Tests for license matching and inheritance. The files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from footfall.llm import licenses
from footfall.llm.license_templates import LICENSE_TEXTS, build_default_templates
from footfall.llm.licenses import scan_licenses
from footfall.session import overridden
from footfall.sources.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    changed_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

MIT = "Released under the MIT License."
GPL = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"


def files(spark, rows):
    return spark.createDataFrame(list(rows), "path string, text string").coalesce(2)


def make_license_header(notice: str) -> str:
    lines = [
        "Copyright (c) 2020 Ann Example. All rights reserved.",
        *textwrap.wrap(notice, 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "import os\n"


def max_aggregate_output_rows(node) -> int:
    """Return the largest output row count of any aggregate in this subtree of an executed plan."""
    output_rows = (
        node.longMetric("numOutputRows").value()
        if "Aggregate" in node.nodeName()
        else 0
    )
    children = node.children()
    return max(
        [
            output_rows,
            *(
                max_aggregate_output_rows(children.apply(n))
                for n in range(children.size())
            ),
        ]
    )


def test_headers_and_license_files_match_their_templates(spark):
    cases = [
        (f"{name}/code.py", make_license_header(text), name)
        for name, text in LICENSE_TEXTS.items()
    ]
    cases += [
        (f"{name}-text/COPYING", text, name) for name, text in LICENSE_TEXTS.items()
    ]
    notices = {
        f"{generate_prose(1, 100_000)}\nThis project is available under the MIT licence.": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        f"{generate_prose(2, 300)} Text licensed under CC BY-SA 4.0. More follows.": "CC-BY-SA-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "You need a license to fish here, and permission to camp.": None,
        "Human rights are for all people.": None,
        "Er kam mit der neuen Version 3 nach Hause.": None,
        "Wir gehen. Komm mit.": None,
        "KOMM MIT!!": None,
        "# MIT": "MIT",
    }
    cases += [(f"{n}.txt", *notice) for n, notice in enumerate(notices.items())]
    cases += [(f"odd-{n}.txt", text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    result = scan_licenses(files(spark, (case[:2] for case in cases)))
    assert dict(result.select("path", "license").collect()) == {
        c[0]: c[2] for c in cases
    }


def test_detects_every_template_as_source_file_header(spark):
    cases = [
        (name, textwrap.indent(text, prefix) + "\nimport os\n")
        for name, text in build_default_templates(spark).collect()
        for prefix in ("# ", "")
    ]
    rows = [
        ("LICENSE", MIT),
        *((f"src/{n}.py", text) for n, (_, text) in enumerate(cases)),
    ]
    result = scan_licenses(files(spark, rows)).where("origin = 'header'")
    expected = {f"src/{n}.py": name for n, (name, _) in enumerate(cases)}
    assert dict(result.select("path", "license").collect()) == expected


def test_custom_templates_match_without_legal_terms(spark):
    rows = [
        ("Short", "Keep this within the house."),
        ("Long", textwrap.fill(generate_prose(1, 120), 50)),
    ]
    templates = spark.createDataFrame(rows, "license string, text string").coalesce(1)
    result = scan_licenses(files(spark, rows), templates)
    assert dict(result.select("path", "license").collect()) == {
        "Short": "Short",
        "Long": "Long",
    }


def test_keyword_prefilter_has_no_false_negatives(spark, monkeypatch):
    template_words = [
        row.text.lower().split() for row in build_default_templates(spark).collect()
    ]
    passages = {
        " ".join(w[i : i + n])
        for w in template_words
        for n in (1, 3, 20)
        for i in range(len(w))
    }
    files_df = files(
        spark, ((f"{n}.txt", passage) for n, passage in enumerate(sorted(passages)))
    )
    actual = collect_sorted_rows(scan_licenses(files_df).dropna())
    monkeypatch.setattr(licenses, "_any_of", lambda _: "^")
    assert actual and actual == collect_sorted_rows(scan_licenses(files_df).dropna())


def test_prose_with_keyword_avoids_per_term_and_per_template_aggregation(
    spark, monkeypatch
):
    group_counts, original_table = [], Scratch.table

    def table_spy(scratch, df):
        df.collect()
        group_counts.append(
            max_aggregate_output_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_table(scratch, df)

    monkeypatch.setattr(Scratch, "table", table_spy)
    unrelated_text = (
        "Er kam mit the " + " ".join(a + b for a in "klmnpqr" for b in "aeiouy") + "."
    )
    rows = [("notice.txt", MIT), *((f"{n}.txt", unrelated_text) for n in range(3000))]
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        result = scan_licenses(files(spark, rows)).select("path", "license").dropna()
    assert collect_sorted_rows(result) == [("notice.txt", "MIT")]
    assert max(group_counts) == len(rows)


def test_best_cosine_similarity_matches_reference_tf_idf(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
        return Counter([*words, *pairwise(words)])

    def to_unit_vector(text: str) -> dict:
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 0.7)
            for term, n in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def compute_best_cosine(text: str) -> float:
        vector = to_unit_vector(text)
        return max(
            sum(vector[term] * other.get(term, 0) for term in vector)
            for other in template_vectors
        )

    templates = build_default_templates(spark).collect()
    license_terms = {
        (name, term) for name, text in templates for term in count_terms(text)
    }
    doc_frequencies = Counter(term for _, term in license_terms)
    idf = {
        term: math.log(len(dict(templates)) / n) + 0.1
        for term, n in doc_frequencies.items()
    }
    template_vectors = [to_unit_vector(text) for _, text in templates]

    license_words = [
        re.findall(r"\w+", text.lower()) for text in LICENSE_TEXTS.values()
    ]
    passages = [
        w[i : i + n]
        for w in license_words
        for n in (4, 25)
        for i in range(0, len(w), 3)
    ]
    texts = {
        f"{n}/LICENSE": " ".join(passage * (1 + n % 3))
        for n, passage in enumerate(passages)
    }
    cosines = {path: compute_best_cosine(text) for path, text in texts.items()}
    expected = {path: cosine for path, cosine in cosines.items() if cosine >= 0.5}
    result = (
        scan_licenses(files(spark, texts.items())).select("path", "similarity").dropna()
    )
    assert 0 < len(expected) < len(texts)
    assert dict(result.collect()) == pytest.approx(expected, abs=1e-6)


def test_files_inherit_license_from_nearest_directory(spark, as_if_huge):
    cases = [
        ("LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("a/b/c/deep.py", "code", "MIT", "inherited", "LICENSE"),
        ("a/license.py", "code", "MIT", "inherited", "LICENSE"),
        ("lib/COPYING.txt", GPL, "GPL-3.0", "license_file", "lib/COPYING.txt"),
        ("/lib//x/./y.py", None, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("lib/own.py", MIT, "MIT", "header", "lib/own.py"),
        ("library/z.py", "", "MIT", "inherited", "LICENSE"),
        (
            "odd/Licence.md",
            "Ask Ann first.",
            "NOASSERTION",
            "license_file",
            "odd/Licence.md",
        ),
        ("odd/z.py", "code", "NOASSERTION", "inherited", "odd/Licence.md"),
        (
            "two/LICENSE-ISC",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "two/LICENSE-ISC",
        ),
        (
            "two/LICENSE-MIT",
            LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "two/LICENSE-MIT",
        ),
        ("two/z.py", "code", "ISC AND MIT", "inherited", "two/LICENSE-ISC"),
        (None, "code", None, None, None),
        (None, MIT, "MIT", "header", None),
    ]
    cases += [cases[1]] * 150
    cases += [
        (f"lib/{n}/z.py", "", "GPL-3.0", "inherited", "lib/COPYING.txt")
        for n in range(150)
    ]
    result = scan_licenses(
        with_conflicting_columns(files(spark, (row[:2] for row in cases)))
    )
    actual = collect_sorted_rows(result.select("path", "license", "origin", "evidence"))
    assert actual == sort_rows((path, *expected) for path, _, *expected in cases)
    assert changed_columns(result) == set()


def test_custom_template_similarity_and_tie_breaking(spark):
    rows = [
        ("B", "house license"),
        ("A", "house license"),
        ("C", "x"),
        (None, "x"),
        ("D", None),
    ]
    templates = spark.createDataFrame(rows, "license string, text string").coalesce(1)
    [row] = scan_licenses(
        files(spark, [("x", "Our house license")]), templates
    ).collect()
    known_sq_norm = 3 * 0.505465**2
    unknown_sq_norm = 2 * 0.7**2
    assert (row.license, row.similarity) == (
        "A",
        pytest.approx((known_sq_norm / (known_sq_norm + unknown_sq_norm)) ** 0.5),
    )


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
