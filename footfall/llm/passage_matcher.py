"""Aho-Corasick matcher used by each task to scan texts for benchmark n-grams."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class PassageMatcher:
    """Match n-grams of `window` words from benchmark items, given as (id, text) pairs.

    Indexing overlapping n-grams would store each word many times. The automaton instead stores
    half-window chunks, spaced so that every n-gram contains one, plus any items shorter than the
    window. When a chunk matches, the n-grams containing it are verified in full.
    """

    def __init__(self, items: Iterable[tuple], window: int):
        self._window = window
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._holders = defaultdict(list)
        for item_id, text in items:
            if words := _tokenize(text.encode()):
                for start in range(max(len(words) - window, 0) + 1):
                    self._holders[b" ".join(words[start : start + window])].append(
                        item_id
                    )
                for chunk in self._pieces(words):
                    self._automaton.add_word(_join_and_pad(chunk), len(chunk))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple], list]:
        """Return the text's word count, matched passages, and sorted ids of the matching items.

        Each passage is (start word, end word, start offset, end offset). Ends are exclusive, and
        offsets are character positions in the original text.
        """
        words = _tokenize(text)
        is_hit = np.zeros(len(words), bool)
        matched_ngrams = set()
        for span in self._suspects(words):
            if (ngram := b" ".join(words[span])) in self._holders:
                is_hit[span] = True
                matched_ngrams.add(ngram)
        if not matched_ngrams:
            return len(words), [], []

        hit_spans = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        offsets = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        passages = [
            (start, end, offsets[start][0], offsets[end - 1][1])
            for start, end in hit_spans
        ]
        return (
            len(words),
            passages,
            sorted(set().union(*map(self._holders.get, matched_ngrams)) - {None}),
        )

    def _pieces(self, words: list[bytes]) -> list[list[bytes]]:
        if len(words) < self._window:
            return [words]
        chunk_size = (self._window + 1) // 2
        ends = range(self._window, len(words) + 1, self._window - chunk_size + 1)
        return [words[end - chunk_size : end] for end in ends]

    def _suspects(self, words: list[bytes]) -> Iterator[slice]:
        """Yield candidate word spans: each matched chunk and every window containing it."""
        normalized = _join_and_pad(words)
        end_word = 0
        prev_offset = 0
        for end_offset, chunk_size in (
            self._automaton.iter(normalized) if self._holders else ()
        ):
            # A match ends on a space, so counting the spaces before it gives the end word index.
            end_word = end_word + normalized.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield slice(end_word - chunk_size, end_word)
            for start in range(
                max(end_word - self._window, 0), end_word - chunk_size + 1
            ):
                yield slice(start, start + self._window)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> str:
    """Join and pad with spaces so only whole words match. Latin-1 gives one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
