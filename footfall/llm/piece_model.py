"""Parse a SentencePiece model file and convert it to a Hugging Face `tokenizers` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Field numbers and model types from the public `sentencepiece_model.proto` schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARSMAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary and encoding settings. A token's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a unigram or BPE model with word-start markers; raise ValueError for any other."""
        fields = list(_iter_protobuf_fields(serialized))
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if not pieces or model_type not in (_UNIGRAM, _BPE):
            raise ValueError("not a SentencePiece model of type unigram or BPE")
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "the model does not put a metaspace marker before its words"
            )
        return cls(
            pieces=tuple(map(_parse_piece, pieces)),
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(_CHARSMAP, b""),
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def texts(self, *piece_types: PieceType) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind in piece_types]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the model's ids. Special tokens like `<s>` encode as plain text."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = self._pre_tokenizer()
        steps = [
            decoders.Replace(METASPACE, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", int(self.adds_prefix))]
        )
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeezes_spaces:
            extra_spaces = Regex(rf"\A +|[ {METASPACE}]+\z|(?<= ) +")
            steps.append(normalizers.Replace(extra_spaces, ""))
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def _pre_tokenizer(self) -> pre_tokenizers.PreTokenizer:
        steps = [
            pre_tokenizers.Metaspace(METASPACE, prepend_scheme="never", split=False)
        ]
        if symbols := sorted(self.texts(PieceType.USER_DEFINED), key=len, reverse=True):
            escaped = (
                "".join(rf"\x{{{ord(char):x}}}" for char in symbol)
                for symbol in symbols
            )
            steps.append(pre_tokenizers.Split(Regex("|".join(escaped)), "isolated"))
        if self.byte_fallback and (self.is_unigram or symbols):
            # Split literal text like `<0x41>` so whole-piece lookups cannot match it as a byte token.
            byte_token_start = Regex("<(?=0x[0-9A-F]{2}>)")
            steps.append(pre_tokenizers.Split(byte_token_start, "merged_with_previous"))
        return pre_tokenizers.Sequence(steps)

    def _names(self) -> list[str]:
        """Return the vocabulary tokens, prefixing a space to those that input must never match.

        Pre-tokenization replaces every space, so prefixed tokens cannot match.
        """
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        return [
            " " * (piece.kind in reserved_types) + piece.text for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        vocab = [
            (token, piece.score) for token, piece in zip(self._names(), self.pieces)
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model, deriving the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
        """
        tokens = self._names()
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split_index], text[split_index:])
            for text in sorted(scores, key=scores.get, reverse=True)
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        ]
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.texts(PieceType.USER_DEFINED)),
            cache_capacity=0,
        )


def _parse_piece(fields: dict) -> Piece:
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, PieceType.NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("the model file is damaged")
