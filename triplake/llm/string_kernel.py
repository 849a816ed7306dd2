"""Gap-weighted string subsequence kernel (Lodhi et al., 2002) for word similarity.

Similarity is based on shared subsequences, contiguous or not. Each skipped character multiplies an occurrence's
weight by `decay`, which makes the kernel robust to single-character insertions and deletions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplake.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    value_sizes,
)

FEATURE_BITS = 22
# Odd hash multipliers, one per character position in a subsequence.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32
)
CHARS_PER_BATCH = 1 << 15
KERNEL_CHARS_PER_BATCH = 1 << 12


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with a row per word and a column per hashed subsequence."""

    word: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given `lengths` that skip up to `max_gaps` characters.

    Word boundary markers count as characters.
    """

    lengths: tuple[int, ...] = (3,)
    decay: float = 0.8
    max_gaps: int = 3

    def features(self, words: pa.Array) -> SparseFeatures:
        """Return L2-normalized feature vectors, whose dot products are the kernel values."""
        keys, weights = [], []
        for word_indices, feature_indices, in_bounds, weight in self._occurrences(
            words
        ):
            keys.append(
                (word_indices[in_bounds].astype(np.int64) << FEATURE_BITS)
                | feature_indices[in_bounds]
            )
            weights.append(np.full(len(keys[-1]), weight))
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        word_indices = keys >> FEATURE_BITS
        values = np.bincount(inverse, np.concatenate(weights))
        return SparseFeatures(
            word_indices,
            keys % (1 << FEATURE_BITS),
            values / np.sqrt(np.bincount(word_indices, values**2))[word_indices],
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `words` and `landmarks`, with values in [0, 1]."""
        landmark_features = self.features(landmarks)
        landmark_features = SparseFeatures(
            *(
                column[np.argsort(landmark_features.feature, kind="stable")]
                for column in landmark_features
            )
        )
        blocks = [np.zeros((0, len(landmarks)))]
        for chunk in slice_by_size(value_sizes(words), KERNEL_CHARS_PER_BATCH):
            word_features, shape = self.features(words[chunk]), (
                chunk.stop - chunk.start,
                len(landmarks),
            )
            low, high = (
                np.searchsorted(landmark_features.feature, word_features.feature, side)
                for side in ("left", "right")
            )
            left = np.repeat(np.arange(len(low)), high - low)
            right = concat_ranges(low, high - low)
            flat_indices = (
                word_features.word[left] * len(landmarks)
                + landmark_features.word[right]
            )
            blocks.append(
                np.bincount(
                    flat_indices,
                    word_features.value[left] * landmark_features.value[right],
                    np.prod(shape),
                ).reshape(shape)
            )
        return np.concatenate(blocks)

    def combination(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the landmark feature vectors.

        Precomputing it makes the cost of `project` independent of the number of landmarks.
        """
        landmark_features = self.features(landmarks)
        direction = np.zeros(1 << FEATURE_BITS, np.float32)
        np.add.at(
            direction,
            landmark_features.feature,
            landmark_features.value * coefficients[landmark_features.word],
        )
        return direction

    def project(
        self, words: pa.Array, direction: np.ndarray, floor: float
    ) -> np.ndarray:
        """Return each word vector's dot product with `direction`, clipped below at a non-negative `floor`.

        An unnormalized vector has the smallest norm when no subsequence repeats. This gives an upper bound on the
        product without sorting, so the exact value is computed only for words whose bound exceeds `floor`.
        """
        products = np.full(len(words), floor, np.float64)
        for chunk in slice_by_size(value_sizes(words), CHARS_PER_BATCH):
            weighted_sums = squared_weights = np.float32(0)
            for word_indices, feature_indices, in_bounds, weight in self._occurrences(
                words[chunk]
            ):
                weights = in_bounds * np.float32(weight)
                weighted_sums = (
                    weighted_sums + direction.take(feature_indices) * weights
                )
                squared_weights = squared_weights + weights * weights
            word_starts = find_run_offsets(word_indices)[:-1]
            is_candidate = np.add.reduceat(
                weighted_sums, word_starts
            ) > floor * np.sqrt(np.add.reduceat(squared_weights, word_starts))
            if is_candidate.any():
                word_features = self.features(words[chunk].filter(is_candidate))
                products[chunk][is_candidate] = np.maximum(
                    np.bincount(
                        word_features.word,
                        word_features.value * direction[word_features.feature],
                    ),
                    floor,
                )
        return products

    def _occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """Yield word indices, subsequence hashes, an in-bounds mask and a weight for each gap pattern.

        The arrays have one entry per start position. The mask selects subsequences that end within their word.
        """
        delimited_words = pc.binary_join_element_wise("\n", words, " ", "")
        code_points = np.frombuffer(
            flatten_bytes(delimited_words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(delimited_words).to_numpy())
        word_indices = offsets_to_parent_indices(word_offsets)
        num_chars = len(code_points)
        remaining_chars = (
            word_offsets[1:][word_indices] - np.arange(num_chars)
        ).astype(np.int32)
        char_hashes = HASH_MULTIPLIERS[:, None] * np.pad(
            code_points, (0, max(self.lengths) + self.max_gaps)
        )
        char_hashes = ((char_hashes ^ (char_hashes >> 15)) * HASH_MULTIPLIERS[0]) >> (
            32 - FEATURE_BITS
        )
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_gaps), length - 1):
                feature_indices = char_hashes[0, :num_chars]
                for position, offset in enumerate(offsets, 1):
                    feature_indices = (
                        feature_indices
                        ^ char_hashes[position, offset : offset + num_chars]
                    )
                yield word_indices, feature_indices, remaining_chars > offsets[
                    -1
                ], self.decay ** (offsets[-1] + 1 - length)
