"""Detect each file's licence from its text, falling back to the one inherited from its directory.

Passages are compared with licence templates by cosine similarity of sparse TF-IDF vectors over
unigrams and bigrams. A file's passages are its comment blocks and sentences, wherever they appear.
Passages with no *key term* from the templates cannot reach the threshold and are not scored. Nor
are those that would miss it even against a template with every term at its maximum weight.

A notice may span several sentences, so sentences with a key term are also concatenated and scored
as one passage, as are those with a legal term. For licence files, each paragraph and the full text
are scored as well.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import let, temp_column_name, with_struct_fields
from footfall.llm.license_templates import RIGHTS_RESERVED, build_default_templates
from footfall.operators.joins import broadcast_if_small, salted_join
from footfall.sources.scratch import Scratch, materialize

# Reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"

# Used to combine a notice scattered through prose into an extra passage. Never excludes a passage.
LEGAL_TERM = r"(?i)licen[cs]|copyright|rights|permi[st]|redistribut|public domain|endorse|version "

SIMILARITY_DIGITS = 6

# The minimum term weight, and the weight of out-of-vocabulary terms. Names and dates in a notice
# should lower the similarity, but much less than the name of another licence does.
COMMON_TERM_WEIGHT = 0.1
UNKNOWN_TERM_WEIGHT = 0.7

# A match counts as single-word if one word contributes more than this fraction of the evidence.
ONE_WORD_SHARE = 0.9

# Target number of passage-template pairs per task, so that the aggregation fits in memory.
PAIRS_PER_TASK = 500_000

# Candidates are much larger in memory than on disk, so broadcasts are also limited by row count.
MAX_BROADCAST_CANDIDATES = 500_000


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Replace each file's `text` with its detected licence. `path` must be slash-separated.

    `templates` has `license` and `text` columns. In the result, `origin` is `header` or
    `license_file` if the licence comes from the file's own text, and `inherited` if it comes from
    the nearest enclosing directory with licence files. `license` is a licence ID, or that
    directory's IDs joined by AND. `evidence` is the path of the best match and `similarity` is its
    cosine similarity. All four are null if no licence is found. A licence file that matches no
    template is NOASSERTION, and still overrides licence files in ancestor directories.

    Licence grants rank above "all rights reserved", followed by highest similarity, then lowest ID.
    A null or empty text matches nothing, and a file with a null path neither inherits nor
    propagates a licence. Rows with a duplicate path or doc_id are treated as separate files.
    """
    spark = files.sparkSession
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    dir_parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    is_license_file = F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit("")).rlike(
        LICENSE_FILE
    )
    with Scratch(spark, "licenses") as scratch:
        index = _build_template_index(
            build_default_templates(spark) if templates is None else templates
        )
        index = scratch.table(index)
        key_term_regex = _any_of(_select_key_terms(index, min_similarity))
        # Materialize the nondeterministic file IDs so that task retries cannot change them.
        parsed_files = scratch.table(
            files.select(
                F.monotonically_increasing_id().alias("file"),
                F.struct("*").dropFields("text").alias("row"),
                F.array_join(dir_parts, "/").alias("dir"),
                is_license_file.alias("is_license_file"),
                _extract_passages(F.col("text"), is_license_file, key_term_regex).alias(
                    "passages"
                ),
            )
        )
        candidates = scratch.table(_candidates(parsed_files, index, min_similarity))
        matches = _find_best_matches(
            _partition_candidates(parsed_files, candidates, index),
            index,
            min_similarity,
        )
        file_licenses = materialize(
            _resolve_file_licenses(parsed_files, scratch.table(matches))
        )
        dir_licenses = materialize(_resolve_inherited_licenses(file_licenses, scratch))

    file_dirs = file_licenses.where("dir IS NOT NULL").select("file", "dir")
    inherited = salted_join(
        file_dirs, dir_licenses, "dir", counted_in="n_files"
    ).select("file", "inherited")
    temp_col = temp_column_name(files, "finding")
    license_match = F.coalesce("own", "inherited").alias(temp_col)
    resolved = file_licenses.join(inherited, "file", "left").select(
        "row.*", license_match
    )
    return with_struct_fields(resolved, F.col(temp_col)).drop(temp_col)


def _select_key_terms(index: DataFrame, min_similarity: float) -> list[str]:
    """Return the key terms: a passage needs at least one to reach `min_similarity` with a template.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the L2 norm of the template's
    unit vector restricted to the shared terms. Each template can therefore omit terms whose
    combined norm is below the threshold. Any order is correct; short, low-weight terms are omitted
    first because they are common in prose.
    """
    postings = index.select("term", F.inline("postings"))
    sort_key = F.col("weight") * F.length("term") ** 2
    prefix_window = Window.partitionBy("license", "template").orderBy(sort_key, "term")
    norms = postings.withColumn(
        "reach", F.sqrt(F.sum(F.col("weight") ** 2).over(prefix_window))
    )
    key_terms = norms.where(F.col("reach") >= min_similarity - 10**-SIMILARITY_DIGITS)
    return sorted(row.term for row in key_terms.select("term").distinct().collect())


def _any_of(terms: list[str]) -> str:
    """Build a regex that finds any of `terms` in normalized text, grouped by first character."""

    def suffix_pattern(term: str) -> str:
        pattern = term[1:].replace(".", r"\.").replace(" ", r"[^\p{L}\d]*+")
        return pattern if term[-1].isdigit() else pattern + r"(?!\p{L})"

    word_branches = ["(?!)"]
    number_branches = ["(?!)"]
    for first_char, group in groupby(terms, lambda term: term[0]):
        branches = number_branches if first_char.isdigit() else word_branches
        branches.append(f"{first_char}(?:{'|'.join(map(suffix_pattern, group))})")
    return rf"(?<!\p{{L}})(?:{'|'.join(word_branches)})|(?=\d)(?:{'|'.join(number_branches)})"


def _extract_passages(
    text: Column, is_license_file: Column, key_term_regex: str
) -> Column:
    def has_key_term(passage: Column) -> Column:
        return _normalize_text(passage).rlike(key_term_regex)

    def extract_notices(sentences: Column) -> Column:
        key_sentences = F.filter(sentences, has_key_term)
        legal_sentences = F.filter(
            sentences, lambda sentence: sentence.rlike(LEGAL_TERM)
        )
        notices = let(
            key_sentences, lambda arr: F.array_append(arr, F.array_join(arr, " "))
        )
        return F.array_remove(
            F.array_append(notices, F.array_join(legal_sentences, " ")), ""
        )

    sentences = F.split(text, r"\n|(?<=[.!?])\s+(?=\p{Lu})")
    comments = F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), 0)
    headers = F.filter(comments, has_key_term)
    paragraphs = F.array_append(F.split(text, r"\n\s*\n"), text)
    empty = F.array().cast("array<string>")
    return F.array_union(
        F.when(
            text.isNotNull(), F.concat(headers, let(sentences, extract_notices))
        ).otherwise(empty),
        F.when(is_license_file & text.isNotNull(), paragraphs).otherwise(empty),
    )


def _normalize_text(text: Column | str) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Return the unigrams and bigrams of each `text`, with a sublinear `tf` of 1 + ln(count).

    Terms are counted within each row, so a task holds the terms of only one text at a time.
    """
    words = F.regexp_extract_all(
        _normalize_text("text"), F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0
    )

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    def count_terms(terms: Column) -> Column:
        def encode_run(start: Column, end: Column) -> Column:
            return F.struct(
                terms[start].alias("term"), (1 + F.ln(end - start)).alias("tf")
            )

        def encode_runs(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, F.size(bounds))
            return F.transform(ends, lambda end, i: encode_run(bounds[i], end))

        indices = F.sequence(F.lit(0), F.size(terms))
        run_bounds = F.filter(
            indices, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1))
        )
        return let(run_bounds, encode_runs)

    return df.select(
        *keys, F.inline(let(F.sort_array(let(words, add_bigrams)), count_terms))
    )


def _l2_normalize(weight: Column, *keys: str) -> Column:
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index of each `term` with its `idf` across licences and its `postings`."""
    valid_templates = templates.select("license", "text").dropna().distinct()
    n_licenses = valid_templates.select("license").distinct().count()
    with_id = valid_templates.withColumn("template", F.xxhash64("text"))
    terms = _term_frequencies(with_id, "license", "template")
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    with_idf = terms.withColumn("idf", F.ln(n_licenses / doc_freq) + COMMON_TERM_WEIGHT)
    weight = _l2_normalize(F.col("tf") * F.col("idf"), "license", "template")
    postings = F.collect_list(F.struct("license", "template", "weight")).alias(
        "postings"
    )
    return with_idf.withColumn("weight", weight).groupBy("term", "idf").agg(postings)


def _explode_passages(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.select("*", F.posexplode("passages").alias("passage", "text"))


def _candidates(
    parsed_files: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return passages that may reach `min_similarity`, with their TF-IDF L2 norm as `length`.

    Using each term's maximum weight across templates gives an upper bound on cosine similarity. The
    bound needs two sums per passage, regardless of the number of terms or matching templates.
    """
    max_weights = index.select(
        "term", "idf", F.array_max("postings.weight").alias("greatest")
    )
    terms = _term_frequencies(_explode_passages(parsed_files), "file", "passage")
    weight = F.col("tf") * F.coalesce("idf", F.lit(UNKNOWN_TERM_WEIGHT))
    norm = F.sqrt(F.sum(weight * weight))
    return (
        terms.join(broadcast_if_small(max_weights), "term", "left")
        .groupBy("file", "passage")
        .agg(
            norm.alias("length"),
            (F.sum(weight * F.col("greatest")) / norm).alias("reach"),
        )
        .where(F.col("reach") >= min_similarity - 10**-SIMILARITY_DIGITS)
        .drop("reach")
    )


def _partition_candidates(
    parsed_files: DataFrame, candidates: DataFrame, index: DataFrame
) -> DataFrame:
    """Join candidates to their `text` and repartition by file, targeting `PAIRS_PER_TASK`."""
    templates = (
        index.select(F.inline("postings")).select("license", "template").distinct()
    )
    n_rows = candidates.count()
    n_cores = parsed_files.sparkSession.sparkContext.defaultParallelism
    if n_rows <= MAX_BROADCAST_CANDIDATES:
        candidates = broadcast_if_small(candidates)
    passages = _explode_passages(parsed_files).join(candidates, ["file", "passage"])
    return passages.repartition(
        max(n_cores, n_rows * templates.count() // PAIRS_PER_TASK), "file"
    )


def _find_best_matches(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each file's best `license` and `similarity`. All steps reuse one shuffle by file.

    Prose with no legal term that matches just one word of a longer template is treated as a false
    positive: the label "# MIT" names a licence, but the sentence "Komm mit!" does not.
    """
    text = F.col("text")
    has_acronym = text.rlike(r"\p{Lu}{2}")
    is_label = has_acronym & ~text.rlike(r"[.!?]")
    is_prose = ~(F.col("is_license_file") | is_label | text.rlike(LEGAL_TERM))
    keys = "file", "passage", "is_prose", "has_acronym"
    passages = passages.withColumns({"is_prose": is_prose, "has_acronym": has_acronym})
    terms = _term_frequencies(passages, *keys, "length")
    product = F.col("own_weight") * F.col("weight")
    cosine = F.sum(product)
    # Bigrams count as extra evidence only if the passage has an acronym, as in "under the MIT".
    evidence = F.when(F.col("has_acronym") | ~F.col("term").contains(" "), product)
    is_partial = F.round(F.sum(F.col("weight") ** 2), SIMILARITY_DIGITS) < 1
    is_single_word_match = F.max(evidence) > ONE_WORD_SHARE * F.sum(evidence)
    is_spurious = F.col("is_prose") & is_partial & is_single_word_match
    scores = (
        terms.join(broadcast_if_small(index), "term")
        .withColumn("own_weight", F.col("tf") * F.col("idf") / F.col("length"))
        .select(*keys, "term", "own_weight", F.inline("postings"))
        .groupBy(*keys, "license", "template")
        .agg(
            F.round(cosine, SIMILARITY_DIGITS).alias("similarity"),
            is_spurious.alias("by_chance"),
        )
    )
    sort_key = F.struct(
        F.col("license") == RIGHTS_RESERVED, -F.col("similarity"), "license"
    )
    matches = scores.where(
        (F.col("similarity") >= min_similarity) & ~F.col("by_chance")
    )
    best_match = F.min_by(F.struct("license", "similarity"), sort_key).alias("best")
    return matches.groupBy("file").agg(best_match).select("file", "best.*")


def _license_match_struct(
    license_id: Column, origin: Column, evidence: Column, similarity: Column
) -> Column:
    return F.struct(
        license_id.alias("license"),
        origin.alias("origin"),
        evidence.alias("evidence"),
        similarity.alias("similarity"),
    )


def _resolve_file_licenses(parsed_files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every file, with the licence declared in its text (if any) in the `own` column."""
    is_license_file = F.col("is_license_file")
    license_id = F.coalesce("license", F.when(is_license_file, UNRECOGNISED))
    origin = F.when(is_license_file, "license_file").otherwise("header")
    license_match = _license_match_struct(
        license_id, origin, F.col("row.path"), F.col("similarity")
    )
    declared_license = F.when(license_id.isNotNull(), license_match)
    return parsed_files.join(matches, "file", "left").select(
        "file", "row", "dir", "is_license_file", declared_license.alias("own")
    )


def _resolve_inherited_licenses(
    file_licenses: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each directory's `n_files` and licence `inherited` from it or its nearest ancestor."""
    sort_key = F.struct(-F.coalesce("own.similarity", F.lit(0.0)), "own.evidence")
    best = F.min_by("own", sort_key)
    licenses = F.array_join(F.sort_array(F.collect_set("own.license")), " AND ")
    inherited = _license_match_struct(
        licenses, F.lit("inherited"), best["evidence"], best["similarity"]
    )
    licensed_dirs = file_licenses.where("is_license_file").groupBy(
        F.col("dir").alias("ancestor")
    )
    licensed_dirs = scratch.table(licensed_dirs.agg(inherited.alias("passed_on")))

    files_with_dir = file_licenses.where("dir IS NOT NULL")
    directories = scratch.table(
        files_with_dir.groupBy("dir").agg(F.count("*").alias("n_files"))
    )
    depths = F.sequence(F.lit(0), F.size(F.split("dir", "/")))
    ancestors = directories.select("*", F.explode(depths).alias("depth")).withColumn(
        "ancestor", F.expr("substring_index(dir, '/', depth)")
    )
    nearest_license = F.max_by(
        "passed_on", F.when(F.col("passed_on").isNotNull(), F.col("depth"))
    )
    joined = salted_join(ancestors, licensed_dirs, "ancestor", "left")
    return joined.groupBy("dir", "n_files").agg(nearest_license.alias("inherited"))
