"""Brute-force reference implementations of the operators, over {doc_id: text} dicts."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

SPACE = " \t\n\v\f\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], width: int) -> list[tuple]:
    """Return all n-grams of `width` words. Shorter non-empty input yields a single n-gram."""
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return [tuple(words[start : start + width]) for start in starts]


def deduplicate_lines(texts: dict, min_lines: int = 3, min_words: int = 50) -> dict:
    """Deduplicate shared lines and long spans. Return each text and its removed line count."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.strip(SPACE)].add(doc_id)
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(SPACE)
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + min_lines + 2, len(nonblank_indices)) + 1
            ):
                span = tuple(
                    lines[index].strip(SPACE) for index in nonblank_indices[start:end]
                )
                is_shared = len(span) == 1 and len(doc_ids_by_line[span[0]]) > 1
                if (
                    is_shared
                    or len(span) >= min_lines
                    or len(split_words(" ".join(span))) >= min_words
                ):
                    if span in seen:
                        removed_indices.update(
                            range(
                                nonblank_indices[start],
                                [*nonblank_indices, len(lines)][end],
                            )
                        )
                    seen.add(span)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        results[doc_id] = (text and "\n".join(remaining_lines), len(removed_indices))
    return results


def base_statistics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def shingle_sets(texts: dict, width: int) -> dict:
    return {
        doc_id: set(word_ngrams(split_words(lower_ascii(text)), width))
        for doc_id, text in texts.items()
    }


def find_similar_pairs(shingles_by_doc: dict, threshold: Fraction) -> dict:
    """Map each sorted ID pair that meets the Jaccard threshold to its shared shingle count."""
    inverted_index, pairs = defaultdict(list), {}
    for right_id, shingles in sorted(shingles_by_doc.items()):
        for left_id, overlap in Counter(
            doc_id for shingle in shingles for doc_id in inverted_index[shingle]
        ).items():
            union_size = len(shingles_by_doc[left_id]) + len(shingles) - overlap
            if overlap * threshold.denominator >= threshold.numerator * union_size:
                pairs[left_id, right_id] = overlap
        for shingle in shingles:
            inverted_index[shingle].append(right_id)
    return pairs


def components(texts: dict, width: int, threshold: Fraction) -> dict:
    """Return each document's shingle count and the smallest doc_id in its connected component."""
    shingles_by_doc = shingle_sets(texts, width)
    parent = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for pair in find_similar_pairs(shingles_by_doc, threshold):
        min_root, max_root = sorted(map(find_root, pair))
        parent[max_root] = min_root
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingles_by_doc.items()
    }


def contamination(texts: dict, items: list[tuple], width: int = 10) -> dict:
    """Return each document's word count, words covered by item n-grams, and matching item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokenize(text), width):
            item_ids_by_ngram[ngram].add(item_id)
    results = {}
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_ids - {None}),
        )
    return results
