"""Vectorized, length-limited canonical Huffman coding for token ids."""

from functools import cached_property

import numpy as np

from triplake.llm.batches import lengths_to_offsets, find_run_offsets

# The decoding table can have up to 2^length rows.
MAX_SUPPORTED_CODE_BITS = 24
MAX_SHORT_CODE_BITS = 15


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unseen ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_SUPPORTED_CODE_BITS} and leave room for {len(used_ids)} codes"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages = np.zeros(0, np.int64)
    leaves_by_depth = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaves_by_depth.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaves_by_depth):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then id, and written MSB first."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._width = max(int(lengths.max(initial=0)), 1)
        self._short_width = min(self._width, MAX_SHORT_CODE_BITS)
        used_ids = np.flatnonzero(lengths)
        self._ids_in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_rows = 1 << (
            self._width - lengths[self._ids_in_order].astype(np.int64)
        )
        # Codes are left-aligned in 64 bits.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids_in_order] = lengths_to_offsets(self._table_rows)[
            :-1
        ].astype(np.uint64) << (64 - self._width)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the sequences delimited by `offsets`, starting each on a byte boundary.

        Return the encoded bytes, the byte offsets of the sequences, and the bit offset of each id.
        """
        unpadded_offsets = lengths_to_offsets(self._lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], np.diff(offsets)
        )
        # Combine codes that start in the same 32-bit word. Overflow bits carry into the next word.
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        run_starts = find_run_offsets(bit_offsets >> 5)[:-1]
        combined = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        words[bit_offsets[run_starts] >> 5] = combined >> 32
        words[(bit_offsets[run_starts] >> 5) + 1] |= combined.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: np.ndarray, start_bits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of token ids, given each block's starting bit offset and id count.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id.
        """
        words = np.pad(data, (0, -len(data) % 8 + 8)).view(">u8").astype(np.uint64)
        table, long_code_shift = self._table
        n_steps = int(counts.max(initial=0))
        entries = np.empty((n_steps, len(counts)), np.uint32)
        bit_offsets = start_bits.astype(np.uint64)
        for step in range(n_steps):
            # Each refill of the 64-bit buffer covers several codes.
            if step % (64 // self._width) == 0:
                word_idx = (bit_offsets >> 6).view(np.int64)
                bit_idx = bit_offsets & 63
                buffer = (words.take(word_idx, mode="clip") << bit_idx) | (
                    words[1:].take(word_idx, mode="clip") >> (64 - bit_idx)
                )
            short_idx, long_idx = (
                (buffer >> (64 - width)).view(np.int64)
                for width in (self._short_width, self._width)
            )
            entries[step] = table.take(
                np.maximum(short_idx, long_idx - long_code_shift), mode="clip"
            )
            lengths = (entries[step] & 31).astype(np.uint64)
            bit_offsets += lengths
            buffer <<= lengths
        return entries.T[np.arange(n_steps) < counts[:, None]] >> 5

    @cached_property
    def _table(self) -> tuple[np.ndarray, int]:
        """Decoding table that maps each lookahead bit pattern to an id, with its code length in the low five bits.

        Short codes are indexed by fewer bits so that the table fits in the CPU cache. Long codes follow them,
        with indices shifted down by the number of rows saved. That shift is returned with the table.
        """
        lengths = self._lengths[self._ids_in_order]
        short_row_counts = self._table_rows >> (self._width - self._short_width)
        row_counts = np.where(
            lengths <= self._short_width, short_row_counts, self._table_rows
        )
        entries = ((self._ids_in_order << 5) | lengths).astype(np.uint32)
        return np.repeat(entries, row_counts), int(
            (self._table_rows - row_counts).sum()
        )
