"""Parse a SentencePiece model file and build the equivalent ``tokenizers`` pipeline."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while pos < len(data):
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if data[pos - 1] < 0x80:
            return value, pos
    raise ValueError("the model file is cut off")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_BYTES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("the model file is cut off or is no protobuf message")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces`` holds the text, score and type of each token id."""

    proto: bytes
    pieces: list[tuple[str, float, int]]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a model from a local file on the driver; executors receive it by broadcast."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a model, raising ValueError if it is corrupt or cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(proto))
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        pieces = [
            (
                piece.get(_PIECE_TEXT, b"").decode(),
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0],
                piece.get(_PIECE_KIND, NORMAL),
            )
            for piece in (
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == _PIECES
            )
        ]
        kinds = {kind for _, _, kind in pieces}
        algorithm = trainer_spec.get(_ALGORITHM, UNIGRAM)
        if not {NORMAL, UNKNOWN} <= kinds or algorithm not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that put the space marker before a word are supported"
            )
        if kinds & {USER_DEFINED, UNUSED}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            proto,
            pieces,
            algorithm,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        return [kind for _, _, kind in self.pieces].index(UNKNOWN)

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of byte pairs where splitting normalised text preserves its token ids.

        The pair must not occur in any piece. Without byte fallback, consecutive unknown characters
        are fused into one token, so the second byte must also be a known character.
        """
        piece_bytes = {
            text.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for text, _, kind in self.pieces
            if kind == NORMAL
        }
        can_start_segment = [
            (
                not 0x80 <= byte < 0xC0
                if self.byte_fallback
                else bytes([byte]) in piece_bytes
            )
            for byte in range(256)
        ]
        can_split = np.tile(can_start_segment, (256, 1))
        for left, right in {
            pair for piece in piece_bytes for pair in zip(piece, piece[1:])
        }:
            can_split[left, right] = False
        return can_split

    def proto_for_normalised_text(self) -> bytes:
        """Return the proto with normalisation disabled; appended fields override earlier ones."""
        overrides = bytes([_CHARACTER_MAP << 3 | _DELIMITED, 0])
        overrides += bytes([_DUMMY_PREFIX << 3, False, _SQUEEZE_SPACES << 3, False])
        return (
            self.proto
            + bytes([_NORMALISER << 3 | _DELIMITED, len(overrides)])
            + overrides
        )

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build the normaliser applied before spaces are escaped, or None if none is needed."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"), ""
                )
            )
        return normalizers.Sequence(steps) if steps else None

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges, ordered by descending score of the merged piece.

        SentencePiece merges the leftmost pair on ties, so longer left pieces come first.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        pairs = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(pairs, key=lambda pair: (-scores["".join(pair)], -len(pair[0])))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text, with space escaping and byte fallback."""
        # Escaped text has no spaces, so a leading space stops input from matching special tokens.
        special_kinds = (UNKNOWN, CONTROL)
        tokens = [
            f" {text}" if kind in special_kinds else text
            for text, _, kind in self.pieces
        ]
        unknown_id = self.unknown_id
        if self.algorithm == BPE:
            model = models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)},
                self._merges(),
                unk_token=tokens[unknown_id],
                fuse_unk=True,
                cache_capacity=0,
                byte_fallback=self.byte_fallback,
            )
        else:
            # Literal text such as <0x41> must score higher as normal pieces than as a byte token.
            penalty_score = 7 * min(-1, *(score for _, score, _ in self.pieces))
            scores = [
                score if kind == NORMAL else penalty_score
                for _, score, kind in self.pieces
            ]
            model = models.Unigram(
                list(zip(tokens, scores)), unknown_id, self.byte_fallback
            )

        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, "never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Replace(tokens[unknown_id], self.unknown_surface),
                decoders.Metaspace(WORD_BOUNDARY_MARKER, "never", split=False),
            ]
        )
        return tokenizer
