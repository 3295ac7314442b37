"""Encode text as SentencePiece token ids and decode ids back to text."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from meterline.llm.batches import (
    get_string_buffers,
    map_text_batches,
    lengths_to_offsets,
)
from meterline.llm.frames import with_struct_fields
from meterline.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from meterline.llm.viterbi import BoundedCache, StreamingViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"

_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
_STEP_BYTES = 1 << 20


def load_model(path: str | None = None) -> PieceModel:
    """Load a local model file, by default from the directory set in TOKENIZER_DIR."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return PieceModel.parse(file.read())


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add each text's token ``ids``, identical to SentencePiece's own output, and ``n_tokens``.

    With ``verify``, also add ``round_trip``, which flags whether the ids decode to the input text.
    It is true unless the model's normalisation or an unknown character made the encoding lossy.

    Each row is encoded independently and in full, so duplicate rows are preserved and empty input
    gives empty output. Null or empty text produces no ids. Ties between paths go to the longer
    final piece. Existing columns with the same name as an output column are overwritten.
    """
    fields = {"ids": "array<int>", "n_tokens": "long"}
    if verify:
        fields["round_trip"] = "boolean"
    # A broadcast value lives as long as the Python worker, so its tasks can share one codec.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = worker_cache.value.setdefault("codec", Codec(model))
        ids = codec.encode(texts)
        results = [ids, ids.value_lengths().cast(pa.int64())]
        if verify:
            results.append(pc.equal(codec.decode(ids), texts))
        return pa.StructArray.from_arrays(results, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(docs, map_text_batches(encode_batch, schema, _STEP_BYTES))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    Null or empty arrays decode to an empty string, and control ids are skipped. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    codec = Codec(model)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    ids = coalesce(col("ids").try_cast("array<int>"), F.array())
    return df.withColumn("text", arrow_udf(decode_batches, "string")(ids))


class Codec:
    """Converts between Arrow arrays of text and ids. Lookup tables are built lazily in the task."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown_id = model.types.index(UNKNOWN)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Every segmentation must split between two bytes that are never adjacent within a piece.
        Texts are pre-split at these points, mostly into words, and each segment's ids are cached.
        """
        normalized = pa.array(
            map(self._normalizer.normalize, texts.to_pylist()), pa.string()
        )
        data, text_offsets = get_string_buffers(normalized)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        segments = _to_binary_array(data, split_points).dictionary_encode()
        cache = self._remembered
        packed_ids = [
            cache[text] for text in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, byte_offsets = get_string_buffers(
            pa.array(packed_ids, pa.binary()).take(segments.indices)
        )
        ids = id_bytes.view(np.int32)
        offsets = byte_offsets[np.searchsorted(split_points, text_offsets)] // 4

        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        offsets -= np.searchsorted(duplicate_indices, offsets)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, duplicate_indices))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._unknown_id,
        )
        data, piece_offsets = get_string_buffers(self._spellings.take(flat_ids))
        text_offsets = piece_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        first_piece_indices = (
            np.searchsorted(piece_offsets, text_offsets, side="right") - 1
        )
        texts = []
        for start, end, first_index in zip(
            text_offsets, text_offsets[1:], first_piece_indices
        ):
            if start < end and self._model.adds_leading_space:
                start += self._model.pieces[flat_ids[first_index]].startswith(
                    SPACE_MARK
                )
            texts.append(data[start:end].tobytes().decode(errors="replace"))
        return pa.array(texts, pa.string())

    def _search(self, segment: bytes) -> bytes:
        packed_ids = self._packed_ids
        return b"".join(
            [packed_ids[piece] for piece in self._viterbi.pieces(segment.decode())]
        )

    @cached_property
    def _remembered(self) -> BoundedCache:
        return BoundedCache(self._search)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.serialized)

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        model = self._model
        scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.ids_of_type(NORMAL).items()
        }
        return StreamingViterbi(scores, by_merges=model.model_type == BPE)

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        """Cache of piece ids packed as 32-bit integers, with byte fallback for unknown characters."""
        piece_ids = self._model.ids_of_type(NORMAL)
        byte_ids = self._model.ids_of_type(BYTE)

        def pack_ids(piece: str) -> bytes:
            byte_pieces = (f"<0x{byte:02X}>" for byte in piece.encode())
            fallback = (byte_ids.get(name, self._unknown_id) for name in byte_pieces)
            return array(
                "i", [piece_ids[piece]] if piece in piece_ids else fallback
            ).tobytes()

        return BoundedCache(pack_ids)

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Mask of byte pairs that span a character boundary and never occur within a piece."""
        data, offsets = get_string_buffers(
            pa.array(list(self._model.ids_of_type(NORMAL)), pa.string())
        )
        inner_indices = np.delete(np.arange(len(data)), offsets[:-1])
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        can_split[data[inner_indices - 1], data[inner_indices]] = False
        return can_split.ravel()

    @cached_property
    def _spellings(self) -> pa.Array:
        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            special_texts = {UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}
            return special_texts.get(
                piece_type, piece.replace(SPACE_MARK, " ")
            ).encode()

        return pa.array(
            map(decode_piece, self._model.pieces, self._model.types), pa.binary()
        )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
