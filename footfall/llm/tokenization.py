"""SentencePiece encoding and decoding, with the `tokenizers` library as the backend.

A token cannot span two characters that are never adjacent in any vocabulary piece. Normalised
texts are split at these boundaries into *fragments*, mostly words and punctuation. A batch has far
fewer distinct fragments than words, so fragments are deduplicated before encoding.

Parity with the `sentencepiece` library is verified for every text: the normalised forms must match,
and the concatenated token IDs of the fragments must equal that library's output for the full text.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.columns import with_struct_fields
from footfall.llm.piece_model import METASPACE, PieceType, Piece, PieceModel
from footfall.llm.texts import BATCH_BYTES, TextBatches, RaggedArray, map_text_batches
from footfall.sources.storage import Location

DEFAULT_MODEL = "piece_bpe_32k.model"

# Limit the inputs per call, because the libraries return one Python object per input.
_FRAGMENTS_PER_CALL = 20_000

_ENCODED = "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"

# Python's "surrogateescape" handler maps each invalid UTF-8 byte to one of these surrogates.
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model from any filesystem Spark supports, by default the local `TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a model file, or set TOKENIZER_DIR")
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    return Location(spark, path).read_bytes()


def encode_texts(df: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Encode `text` using `threads` threads per task, adding `token_ids` and `n_tokens`.

    Also adds two checks: `parity` is true if the result matches the `sentencepiece` library, and
    `round_trip` is true if the IDs decode to the exact input. The round trip fails if normalisation
    is lossy, or if the text contains the metaspace marker, which decodes to a space. Null and empty
    texts have no tokens and pass both checks. Duplicate rows get identical results.
    """
    PieceModel.parse(model)
    encode = partial(_encode_batches, model=model, threads=threads)
    return with_struct_fields(
        df, map_text_batches("text", encode, _ENCODED, 2 * BATCH_BYTES)
    )


def decode_tokens(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column.

    Control tokens decode to an empty string, and invalid UTF-8 bytes to U+FFFD. The text is null
    if `token_ids` is null, or contains a null or an out-of-vocabulary ID.
    """
    vocab_size = len(PieceModel.parse(model).pieces)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(PieceModel.parse(model))
        for ids in batches:
            yield decoder.decode(RaggedArray.of_lists(ids))

    is_valid = F.forall("token_ids", lambda token: token.between(0, vocab_size - 1))
    ids = F.when(is_valid, F.col("token_ids")).otherwise(F.array()).cast("array<int>")
    return df.withColumn("text", F.when(is_valid, F.arrow_udf(decode, "string")(ids)))


def _encode_batches(batches: TextBatches, model: bytes, threads: int) -> Iterator[dict]:
    # `tokenizers` sizes its thread pool from the environment on the first encode in each process.
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(encoder.model)
    for texts in batches:
        ids, parity = encoder.encode(texts)
        yield {
            "token_ids": ids.to_lists(),
            "n_tokens": ids.lengths,
            "parity": parity,
            "round_trip": pc.equal(decoder.decode(ids), texts),
        }


class PieceEncoder:
    """Encodes text batches with the converted tokenizer and checks parity with `sentencepiece`."""

    def __init__(self, model_proto: bytes):
        self.model = PieceModel.parse(model_proto)
        self._tokenizer = self.model.tokenizer()
        self._normalizer = self._tokenizer.normalizer
        self._tokenizer.normalizer = None
        self._original = SentencePieceProcessor(model_proto=model_proto)
        self._may_cut = _cut_table(self.model)

    def encode(self, texts: pa.StringArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's token IDs and whether they match the `sentencepiece` library."""
        strings = texts.to_pylist()
        normalized = _replace_metaspace(
            [self._normalizer.normalize_str(text) for text in strings]
        )
        texts_match = pc.equal(
            normalized,
            _replace_metaspace([self._original.normalize(text) for text in strings]),
        )

        distinct_fragments, fragment_indices = self._fragments(normalized)
        fragment_tokens = self._encode_fragments(
            distinct_fragments.to_numpy(zero_copy_only=False).tolist()
        )
        tokens = RaggedArray.of_lists(fragment_tokens.take(fragment_indices.values))
        ids = RaggedArray(tokens.values, tokens.bounds[fragment_indices.bounds])
        ids_match = [
            row.tolist() == self._original.encode(text)
            for row, text in zip(ids, strings)
        ]
        return ids, np.asarray(texts_match) & np.array(ids_match, bool)

    def _fragments(self, texts: pa.StringArray) -> tuple[pa.StringArray, RaggedArray]:
        """Split the texts, returning the distinct fragments and each text's indices into them."""
        data = RaggedArray.of_bytes(texts)
        is_start = data.is_first()
        is_start[1:] |= self._may_cut[data.values[:-1], data.values[1:]]
        starts = np.flatnonzero(is_start)
        fragments = RaggedArray(
            data.values, np.append(starts, len(is_start))
        ).to_binary()
        encoded = fragments.dictionary_encode()
        indices = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, data.bounds)
        )
        return encoded.dictionary.cast(pa.string()), indices

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        list_type = pa.list_(pa.int32())
        arrays = [pa.array([], list_type)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            arrays.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.concat_arrays(arrays)


class PieceDecoder:
    """Decodes batches of token IDs using a lookup table of each piece's surface bytes."""

    def __init__(self, model: PieceModel):
        self._model = model
        surfaces = [self._surface(piece) for piece in model.pieces]
        self._is_marked = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._is_blank = np.array([surface in (b"", b" ") for surface in surfaces])
        self._is_silent = np.array([not surface for surface in surfaces])
        # The second half of the table holds the same pieces with the leading metaspace stripped.
        self._surfaces = pa.array(
            surfaces + [surface[1:] for surface in surfaces], pa.binary()
        )

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        surface_indices = ids.values
        if self._model.adds_prefix or self._model.squeezes_spaces:
            surface_indices = surface_indices.copy()
            surface_indices[self._leading_markers(ids)] += len(self._model.pieces)
        token_bytes = RaggedArray.of_bytes(self._surfaces.take(surface_indices))
        raw = RaggedArray(
            token_bytes.values, token_bytes.bounds[ids.bounds]
        ).to_binary()
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array(
                [text.translate(_ESCAPED_BYTES) for text in escaped], pa.string()
            )

    def _leading_markers(self, ids: RaggedArray) -> list[int]:
        """Return flat indices of tokens whose metaspace starts the text and must be stripped."""
        indices = []
        for start, row in zip(ids.bounds.tolist(), ids):
            for index, token in enumerate(row, start):
                if self._is_marked[token]:
                    indices.append(index)
                is_collapsed = self._model.squeezes_spaces and self._is_marked[token]
                if not (
                    self._is_silent[token] or is_collapsed and self._is_blank[token]
                ):
                    break
        return indices

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        if piece.kind == PieceType.UNKNOWN:
            return self._model.unknown_surface.encode()
        return (
            b""
            if piece.kind == PieceType.CONTROL
            else piece.text.replace(METASPACE, " ").encode()
        )


def _replace_metaspace(texts: list[str]) -> pa.StringArray:
    return pa.array([text.replace(METASPACE, " ") for text in texts], pa.string())


def _cut_table(model: PieceModel) -> np.ndarray:
    """Build a 256x256 lookup table of whether text can be split between two adjacent bytes."""
    can_split = np.zeros((256, 256), bool)
    if model.byte_fallback:
        can_split[:, :0x80] = can_split[:, 0xC0:] = True
    elif METASPACE in model.texts(PieceType.NORMAL):
        # Consecutive unknown characters merge into one token, so only split before a known one.
        can_split[:, ord(" ")] = True
    pieces = RaggedArray.of_bytes(
        _replace_metaspace(model.texts(PieceType.NORMAL, PieceType.USER_DEFINED))
    )
    inner_offsets = np.flatnonzero(~pieces.is_first())
    can_split[pieces.values[inner_offsets - 1], pieces.values[inner_offsets]] = False
    return can_split
