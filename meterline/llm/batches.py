"""Vectorized hashing of words and character n-grams over text batches in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from meterline.llm.columns import WHITE_SPACE, text_or_empty

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 1 << 10
_MAX_NGRAM_LENGTH = 5
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 1 << 18
) -> Column:
    """Apply ``func`` to the ``text`` column in slices of about ``slice_bytes``.

    Null text is treated as empty. Slicing makes the memory use of ``func`` scale with the longest
    text. Arrow batches are allocated off-heap on the executors, so this also caps the session's
    batch size at 4 MB unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SIZE_SETTING, conf.get(_BATCH_SIZE_SETTING, "4m"))

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
            starts = np.flatnonzero(
                np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1)
            )
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                yield func(texts[start:end].cast(pa.string()))

    return arrow_udf(apply_in_slices, return_type)(text_or_empty())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. ``parts`` must not be empty."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, parts))), np.concatenate(parts)
    )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string array, which must not contain nulls."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class PaddedTexts:
    """Texts in a single UTF-8 buffer, space-padded so that no word or n-gram spans two texts.

    Text ``i`` and its padding occupy the bytes from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(
            " " * (_MAX_NGRAM_LENGTH - 1), texts, " ", ""
        )
        self._bytes, self.bounds = get_string_buffers(padded)
        extended = np.append(self._bytes, np.full(8, ord(" "), np.uint8))
        self._eight_bytes_at = np.ndarray(len(self._bytes), "<u8", extended, strides=1)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per word, in order, and each text's offsets into those hashes."""
        boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(self._bytes))) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)[:-1]
        word_indices = np.repeat(np.arange(len(starts)), chunk_counts)
        byte_offsets = 8 * (np.arange(len(word_indices)) - chunk_offsets[word_indices])
        bytes_left = lengths[word_indices] - byte_offsets
        chunks = (
            self._eight_bytes_at[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        chunk_hashes = mix64(chunks + bytes_left.astype(np.uint64) * GOLDEN_GAMMA)
        return mix64(np.add.reduceat(chunk_hashes, chunk_offsets)), np.searchsorted(
            starts, self.bounds
        )

    def gram_buckets(self, orders: Sequence[int], bits: int) -> Iterator[np.ndarray]:
        """For each n-gram order (at most 5), yield every position's bucket in ``[0, 2 ** bits)``."""
        windows = self._eight_bytes_at.copy()
        for order, multiplier in zip(orders, mix64(np.array(orders, np.uint64)) | 1):
            hashes = windows & _LOW_BYTE_MASKS[order]
            hashes *= multiplier
            hashes >>= 64 - bits
            yield hashes.view(np.int64)
