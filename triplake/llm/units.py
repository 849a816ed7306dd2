"""Executor-side views of texts as sequences of bytes or words, the units used to measure passage length.

Each unit has a one-byte code, and `bounds` holds each text's offsets into the codes. Equal units have equal codes,
so comparing codes finds every match, and comparing `pieces` rules out false positives.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from triplake.llm.batches import (
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    mix_hashes,
)


class ByteUnit:
    """Byte-level view of texts, using each byte's value as its code."""

    name = "bytes"

    def __init__(self, texts: pa.Array):
        self.codes, self.bounds = flatten_bytes(texts)

    def pieces(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[bytes]:
        """Return units [start, stop) of each given text as bytes that are equal if and only if the units are."""
        return slice_bytes(
            self.codes.tobytes(),
            self.bounds[text_idx] + start,
            self.bounds[text_idx] + stop,
        )

    def offsets(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of units [start, stop) within each given text."""
        return start, stop


class WordUnit:
    """Word-level counterpart of `ByteUnit`. Splits on ASCII whitespace and ignores differences in spacing."""

    name = "words"

    def __init__(self, texts: pa.Array):
        self._data, self._text_bounds = flatten_bytes(texts)
        in_word = (self._data != ord(" ")) & (
            (self._data < ord("\t")) | (self._data > ord("\r"))
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._text_bounds] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

    @cached_property
    def codes(self) -> np.ndarray:
        """A one-byte hash of each word's first and last eight bytes."""
        windows = sliding_uint64(self._data)
        num_bytes = np.minimum(self._ends - self._starts, 8)
        unused_bits = (64 - 8 * num_bytes).astype(np.uint64)
        prefix = windows[self._starts] << unused_bits
        suffix = windows[self._ends - num_bytes] << unused_bits
        return (mix_hashes(mix_hashes(prefix) + suffix) >> 56).astype(np.uint8)

    def pieces(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[bytes]:
        normalised, word_offsets = self._evenly_spaced
        return slice_bytes(
            normalised,
            word_offsets[self.bounds[text_idx] + start],
            word_offsets[self.bounds[text_idx] + stop],
        )

    def offsets(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        base_word = self.bounds[text_idx]
        base_byte = self._text_bounds[text_idx]
        return (
            self._starts[base_word + start] - base_byte,
            self._ends[base_word + stop - 1] - base_byte,
        )

    @cached_property
    def _evenly_spaced(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by a single space, and the word offsets into it."""
        lengths = self._ends - self._starts + 1
        normalised = self._data.take(concat_ranges(self._starts, lengths), mode="clip")
        word_offsets = lengths_to_offsets(lengths)
        normalised[word_offsets[1:] - 1] = ord(" ")
        return normalised.tobytes(), word_offsets


Unit = type[ByteUnit] | type[WordUnit]


def slice_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
    return map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
