"""Shingle sets and their parity sketches.

Each shingle's hash selects a 64-bit block of the sketch and flips one bit of it. Shingles common to
two sets cancel out, so the Hamming distance between two sketches is at most the size of the sets'
symmetric difference. Likewise, sets that differ in k shingles differ in at most k blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterline.llm.batches import GOLDEN_GAMMA, PaddedTexts, mix64

_BAND_GROWTH = 1.3

# Beyond the k + 1 blocks that the pigeonhole principle needs, a sketch has 6 + k / 4 spare ones.
SPARE_BLOCKS = 6
DISTANCE_PER_SPARE_BLOCK = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``width``-word shingles reach a Jaccard ``threshold``."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words, bounds = PaddedTexts(pc.ascii_lower(texts)).word_hashes()
        shingle_hashes = _hash_shingles(words, self.width)
        sets = []
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start < self.width:
                sets.append(_hash_shingles(words[start:end], end - start))
            else:
                ordered = np.sort(shingle_hashes[start : end - self.width + 1])
                sets.append(
                    np.concatenate(
                        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
                    )
                )
        return sets

    def reach(self, size: int) -> int:
        """Return the maximum symmetric difference with a similar set of at least this size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def bands(self, size: int) -> list[int]:
        """Return the size bands a set belongs to, each identified by its maximum ``reach``.

        A pair is compared in the band of its smaller set, so a set is assigned to its own band and
        those of smaller sets it could match. A set with a ``reach`` of 0 only has exact matches.
        """
        min_distance = self.reach(math.ceil(size * self.threshold))
        max_distance = self.reach(size)
        bands, band = [], 0
        while band < max_distance:
            band = max(band + 1, int(band * _BAND_GROWTH))
            if band >= min_distance:
                bands.append(band)
        return bands

    def links(
        self, sets: list[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and Jaccard similarity of each similar pair whose ``labels`` differ.

        Only pairs whose sketches are close enough are verified. The caller may merge labels
        during iteration to skip comparisons within the merged cluster.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.array([len(shingles) for shingles in sets])
        num_blocks = block_count(self.reach(int(sizes.max())))
        sketches = np.stack(
            [compute_parity_sketch(shingles, num_blocks) for shingles in sets]
        )
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            max_distances = (
                (sizes[i] + sizes[candidates])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            is_close = (
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
                <= max_distances
            )
            for j, max_distance in zip(candidates[is_close], max_distances[is_close]):
                if labels[i] == labels[j]:
                    continue
                distance = symmetric_difference_size(sets[i], sets[j])
                if distance <= max_distance:
                    total_size = sizes[i] + sizes[j]
                    yield i, j, (total_size - distance) / (total_size + distance)

    def merge_similar(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Cluster sets that are similar or share a label; return each set's minimum cluster label.

        A cluster of near-duplicates costs about one verification per set.
        """
        labels = labels.copy()
        for i, j, _ in self.links(sets, labels):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels[labels == max_label] = min_label
        return labels


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + count]
    return mix64(hashes)


def symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that occur in exactly one of two non-empty sets."""
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return len(left) + len(right) - 2 * overlap


def block_count(band: int) -> int:
    """Return the number of blocks per sketch for a size band."""
    return band + 1 + SPARE_BLOCKS + band // DISTANCE_PER_SPARE_BLOCK


def _xor_by_block(
    shingles: np.ndarray, values: np.ndarray, num_blocks: int
) -> np.ndarray:
    blocks = np.zeros(num_blocks, np.uint64)
    np.bitwise_xor.at(
        blocks, ((shingles >> 32) * num_blocks >> 32).view(np.int64), values
    )
    return blocks


def compute_parity_sketch(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return the parity sketch of a set as ``num_blocks`` 64-bit blocks."""
    return _xor_by_block(shingles, np.uint64(1) << (shingles & 63), num_blocks)


def compute_block_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Return a join key per sketch block, equal for sets with the same shingles in that block.

    The key uses the XOR of the full shingle hashes. A block's few parity bits are not enough,
    since unrelated documents in a large corpus would collide by chance.
    """
    num_blocks = block_count(band)
    block_ids = np.arange(band << 32, (band << 32) + num_blocks, dtype=np.uint64)
    return (
        _xor_by_block(shingles, shingles, num_blocks) + block_ids * GOLDEN_GAMMA
    ).view(np.int64)
