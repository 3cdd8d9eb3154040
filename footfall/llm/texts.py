"""Vectorised work on batches of texts inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task works on about this much text at a time. A longer text is a batch of its own.
BATCH_BYTES = 4 << 20

# An odd multiplier with well-mixed bits: 2**64 over the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TextBatches = Iterator[pa.StringArray]


def map_text_batches(
    text: Column | str,
    run: Callable[[TextBatches], Iterator[dict]],
    returns: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """A struct with the fields declared in `returns`, computed by `run` once per task.

    `run` yields the fields' values for each batch of texts. It sees a null as an empty text, and
    bytes that are not UTF-8 as replacement characters. No other column leaves the JVM.
    """
    schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for fields in run(
            part for batch in batches for part in split_batch(batch, batch_bytes)
        ):
            yield pa.record_batch(fields, schema=arrow_schema).to_struct_array()

    # Unless marked like this, the function would be copied into every filter on its result.
    return F.arrow_udf(compute, schema).asNondeterministic()(readable(text))


def readable(text: Column | str) -> Column:
    """The text as valid UTF-8, and empty if it is null."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_batch(texts: pa.Array, part_bytes: int = BATCH_BYTES) -> TextBatches:
    """Cut a batch between its texts into parts of about the given size."""
    sizes = pc.binary_length(texts).to_numpy()
    part = (np.cumsum(sizes) - sizes) // part_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(part, prepend=-1)), len(texts)]
    ):
        yield texts[start:end].cast(pa.string())


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.StringArray | pa.BinaryArray) -> Self:
        """The bytes of each text, without a copy."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """The place of each value in its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def is_first(self) -> np.ndarray:
        """Whether each value opens its row."""
        first = np.zeros(len(self.values) + 1, bool)
        first[self.bounds] = True
        return first[:-1]

    def looked_up(self, table: np.ndarray) -> Self:
        """The same rows, with each value replaced by its entry in a table."""
        return RaggedArray(table[self.values], self.bounds)

    def where(self, keep: np.ndarray) -> Self:
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.bounds))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """One number for each row, and 0 for an empty one."""
        filled = self.lengths > 0
        result = np.zeros(len(self))
        result[filled] = operation.reduceat(
            self.values, self.bounds[:-1][filled], dtype=float
        )
        return result

    def distinct(self) -> Self:
        """Each row sorted, and without repeats."""
        ordered = RaggedArray(self.values.copy(), self.bounds)
        for row in ordered:
            row.sort()
        is_new = ordered.is_first()
        is_new[1:] |= ordered.values[1:] != ordered.values[:-1]
        return ordered.where(is_new)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Rows of bytes as an Arrow array."""
        offsets = pa.array(self.bounds, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class EncodedWords:
    """The words of each text as `codes`, which are places in the batch's `distinct` words.

    A word is a run of anything but ASCII white space.
    """

    distinct: pa.StringArray
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Self:
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        codes = RaggedArray.of_lengths(
            encoded.indices.to_numpy(), lists.value_lengths().to_numpy()
        )
        empty = encoded.dictionary.index("").as_py()
        return cls(encoded.dictionary, codes.where(codes.values != empty))

    def hashes(self) -> RaggedArray:
        """A 64-bit hash of each word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return self.codes.looked_up(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        )


def word_starts(texts: pa.StringArray, chosen: np.ndarray) -> np.ndarray:
    """Where some words start in their texts, in code points. Words count through the batch."""
    data = RaggedArray.of_bytes(texts)
    is_space = (data.values == 0x20) | ((data.values >= 0x09) & (data.values <= 0x0D))
    starts = np.flatnonzero(~is_space & (np.roll(is_space, 1) | data.is_first()))[
        chosen
    ]
    origins = data.bounds[np.searchsorted(data.bounds, starts, "right") - 1]
    continuations = np.flatnonzero(data.values >> 6 == 0b10)
    inner = np.searchsorted(continuations, starts) - np.searchsorted(
        continuations, origins
    )
    return starts - origins - inner


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Signed 64-bit hashes of all runs of `width` words. Fewer words, but not none, make one."""
    places = np.arange(len(word_hashes.values)) + word_hashes.owners() * width
    padded = np.zeros(len(places) + (len(word_hashes) + 1) * width, np.uint64)
    padded[places] = word_hashes.values
    mixed = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        mixed += padded[shift : shift - width]
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    lengths = word_hashes.lengths
    last_start = np.repeat(np.maximum(lengths - width, 0), lengths)
    runs = RaggedArray(mixed[places].view(np.int64), word_hashes.bounds)
    return runs.where(runs.positions() <= last_start)
