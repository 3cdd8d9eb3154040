"""Word-level features for language identification: Unicode script and character n-grams."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.texts import RaggedArray

# Unicode ranges of the common scripts. All other letters share a single catch-all script ID.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
NO_SCRIPT = 0
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# N-grams up to this length are hashed into buckets. The last bucket is reserved for "no n-gram".
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NO_NGRAM = 1 << BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def get_script_id(character: str) -> int:
    """Return the 1-based script ID of a letter, or `NO_SCRIPT` for any other character."""
    if not character.isalpha():
        return NO_SCRIPT
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(low <= ord(character) <= high for low, high in ranges):
            return script_id
    return N_SCRIPTS - 1


def _normalize_code_point(character: str) -> int:
    """Return the lowercase code point of a letter or mark. Anything else maps to a space."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


@dataclass(frozen=True)
class WordFeatures:
    """Per-word features: the number of `letters`, the `script` ID and `ngrams` of each length.

    A mixed-script word is assigned the highest script ID among its letters.
    """

    letters: np.ndarray
    script: np.ndarray
    ngrams: list[RaggedArray]

    @classmethod
    def of(cls, words: pa.StringArray) -> Self:
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        joined = RaggedArray.of_bytes(padded).values.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        characters = RaggedArray.of_lengths(
            code_points, pc.utf8_length(padded).to_numpy()
        )

        counts = np.bincount(code_points)
        script_ids = np.zeros(len(counts), np.uint8)
        normalized = np.zeros(len(counts), np.uint32)
        for code in np.flatnonzero(counts):
            script_ids[code], normalized[code] = get_script_id(
                chr(code)
            ), _normalize_code_point(chr(code))

        letter_counts = characters.looked_up(script_ids != NO_SCRIPT).reduce()
        word_scripts = characters.looked_up(script_ids).reduce(np.maximum).astype(int)
        ngrams = [
            RaggedArray(buckets, characters.bounds)
            for buckets in _ngram_buckets(normalized[code_points])
        ]
        return cls(letter_counts, word_scripts, ngrams)


def _ngram_buckets(code_points: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram starting at each position, as one array per length.

    N-grams with an interior space or no letters map to `NO_NGRAM`.
    """
    is_letter = code_points != ord(" ")
    hashes = np.zeros_like(code_points)
    is_within_word = np.ones_like(is_letter)
    has_letter = np.zeros_like(is_letter)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, -offset)
        ) * _HASH_MULTIPLIER
        has_letter |= np.roll(is_letter, -offset)
        if offset > 1:
            is_within_word &= np.roll(is_letter, 1 - offset)
        buckets.append(
            np.where(
                has_letter & is_within_word, hashes >> (32 - BUCKET_BITS), NO_NGRAM
            )
        )
    return buckets
