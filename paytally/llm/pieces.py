"""SentencePiece encoding and decoding with ``tokenizers``, validated against ``sentencepiece``.

Text is split at boundaries that no piece can span, so its token ids are the concatenated ids of its
segments. Segments repeat like words, so they are cached: only cache misses go to the multithreaded
tokenizer, and Arrow reassembles the results. The time saved makes it affordable to check every
segment against ``sentencepiece`` as well.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paytally.llm.batches import (
    slice_by_size,
    byte_lengths,
    split_bytes,
    concat_bytes,
    list_lengths,
    offsets,
    sum_runs,
)
from paytally.llm.columns import text_or_empty
from paytally.llm.piece_model import BYTE, CONTROL, WORD_BOUNDARY_MARKER, PieceModel
from paytally.llm.staging import broadcast_object

THREADS = 2

_BATCH_BYTES = 2 << 20
_BYTES_PER_CALL = 64 << 10
_MAX_CACHE_BYTES = 16 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


class _SegmentCache:
    """Splits rows into segments and caches each conversion. The cache is cleared when full."""

    def __init__(self, convert: Callable[[pa.Array], pa.Array]):
        self._convert = convert
        self._parts = pa.array([], pa.binary())
        self._results = convert(self._parts)

    def convert(
        self, data: np.ndarray, row_sizes: np.ndarray, can_split: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the converted segments of ``data`` and the number of segments in each row."""
        boundaries = np.append(can_split, True)
        boundaries[offsets(row_sizes)] = True
        boundaries = np.flatnonzero(boundaries)
        num_cached = len(self._parts)
        segments = pa.concat_arrays(
            [self._parts, split_bytes(data, boundaries * data.itemsize)]
        )
        segments = segments.dictionary_encode()
        uncached = segments.dictionary[num_cached:]
        chunks = slice_by_size(byte_lengths(uncached), _BYTES_PER_CALL)
        results = pa.concat_arrays(
            [self._results, *(self._convert(uncached[chunk]) for chunk in chunks)]
        )
        num_retained = (
            len(results)
            if segments.dictionary.nbytes + results.nbytes < _MAX_CACHE_BYTES
            else 0
        )
        self._parts, self._results = (
            segments.dictionary[:num_retained],
            results[:num_retained],
        )
        return results.take(segments.indices[num_cached:]), np.diff(
            np.searchsorted(boundaries, offsets(row_sizes))
        )


class PieceCodec:
    """Encodes and decodes non-null Arrow texts and id lists with a ``tokenizers`` pipeline."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._safe_cuts = model.safe_cuts().ravel()
        self._normaliser = model.normaliser()
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model.proto)
        self._on_parts = SentencePieceProcessor(
            model_proto=model.proto_for_normalised_text()
        )
        self._encoded = _SegmentCache(self._encode_parts)
        self._decoded = _SegmentCache(self._decode_parts)
        self._unknown = model.unknown_id
        self._visible = np.array([kind != CONTROL for _, _, kind in model.pieces])
        self._opens_part = np.array(
            [
                (
                    not 0x80 <= int(text[1:-1], 16) < 0xC0
                    if kind == BYTE
                    else not text[0].islower()
                )
                for text, _, kind in model.pieces
            ]
        )

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        texts = _to_string_list(segments)
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        expected_ids = self._on_parts.encode(texts, num_threads=1)
        mismatches = [actual != expected for actual, expected in zip(ids, expected_ids)]
        columns = [pa.array(ids, _TOKEN_IDS_TYPE), pa.array(mismatches, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["ids", "differs"])

    def _decode_parts(self, segments: pa.Array) -> pa.Array:
        ids = concat_bytes(segments).view(np.int32).tolist()
        id_offsets = offsets(byte_lengths(segments) // 4).tolist()
        id_lists = [ids[start:stop] for start, stop in zip(id_offsets, id_offsets[1:])]
        return pa.array(
            self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._normaliser:
            texts = pa.array(
                map(self._normaliser.normalize_str, _to_string_list(texts)), pa.string()
            )
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's ids and parity flag, falling back to ``sentencepiece`` on mismatch."""
        normalised = self._normalise(texts)
        data = concat_bytes(normalised)
        can_split = self._safe_cuts[np.roll(data, 1).astype(np.uint16) << 8 | data]
        segments, segment_counts = self._encoded.convert(
            data, byte_lengths(normalised), can_split
        )
        segment_token_ids, mismatches = segments.flatten()
        ids = pa.ListArray.from_arrays(
            segment_token_ids.offsets.take(offsets(segment_counts)),
            segment_token_ids.values,
        )

        expected = pa.array(
            map(self._original.normalize, _to_string_list(texts)), pa.string()
        )
        parity = np.array(
            pc.equal(
                normalised, pc.replace_substring(expected, WORD_BOUNDARY_MARKER, " ")
            )
        )
        parity &= sum_runs(np.array(mismatches), segment_counts) == 0
        if not parity.all():
            fallback_ids = self._original.encode(
                _to_string_list(pc.if_else(parity, "", texts)), num_threads=1
            )
            ids = pc.if_else(parity, ids, pa.array(fallback_ids, _TOKEN_IDS_TYPE))
        return ids, parity

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._visible)), ids, self._unknown
        ).astype(np.int32)
        is_visible = self._visible[ids]
        ids = ids[is_visible]
        row_sizes = sum_runs(is_visible, list_lengths(id_lists))
        segments, segment_counts = self._decoded.convert(
            ids, row_sizes, self._opens_part[ids]
        )
        text_offsets = offsets(byte_lengths(segments))[offsets(segment_counts)]
        texts = split_bytes(concat_bytes(segments), text_offsets).cast(pa.string())
        if self._model.dummy_prefix or self._model.squeeze_spaces:
            unprefixed = pc.utf8_replace_slice(texts, 0, 1, "")
            return pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)
        return texts


@dataclass
class _WorkerCodec:
    """Broadcast wrapper that lazily builds a codec per Python worker and reuses it across tasks."""

    proto: bytes
    threads: int
    codec: PieceCodec | None = field(default=None, init=False)

    def get(self) -> PieceCodec:
        if self.codec is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
            os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
            self.codec = PieceCodec(PieceModel.parse(self.proto))
        return self.codec


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    threads: int = THREADS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row's full text, returning one row with its ``token_ids`` and ``n_tokens``.

    ``parity`` is true if the ``tokenizers`` pipeline matched ``sentencepiece`` on the normalised
    text and on every segment; otherwise the ids come from ``sentencepiece``. Unigram models break
    score ties by floating-point rounding, so encoding the unsplit text may give different ids.
    ``round_trip`` is true if decoding restores the input, which normalisation may prevent.
    Null and empty texts have no tokens, and no BOS or EOS token is added. Duplicate rows and rows
    with null ids are encoded as usual, and an empty input gives an empty result.
    """
    broadcast_codec = broadcast_object(
        docs.sparkSession, _WorkerCodec(model.proto, threads)
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
                codec = broadcast_codec.value.get()
                texts = batch["text"][chunk]
                ids, parity = codec.encode(texts)
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        "n_tokens": list_lengths(ids).astype(np.int64),
                        "token_ids": ids,
                        "parity": parity,
                        "round_trip": pc.equal(codec.decode(ids), texts),
                    }
                )

    input_df = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = (
        f"id {input_df.schema['id'].dataType.simpleString()}, "
        "n_tokens long, token_ids array<int>, parity boolean, round_trip boolean"
    )
    return input_df.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel,
    threads: int = THREADS,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode token ids into ``text``, returning one row per input row.

    A null or empty list decodes to an empty string. Control tokens are skipped, null and
    out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_codec = broadcast_object(
        encoded.sparkSession, _WorkerCodec(model.proto, threads)
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(list_lengths(id_lists), _BATCH_BYTES // 4)
        return pa.concat_arrays(
            [broadcast_codec.value.get().decode(id_lists[chunk]) for chunk in chunks]
        )

    return encoded.select(id_col, decode(F.coalesce(ids_col, F.array())).alias("text"))
