"""Group fixed-length byte windows into runs that share a content-defined anchor (winnowing).

A window's anchor is whichever of its leading positions starts the byte n-gram with the minimum hash. Identical
windows select the same relative position wherever they occur, and adjacent windows usually share an anchor, so one
anchor can represent a whole run of windows without missing a match.
"""

from typing import NamedTuple

import numpy as np

from triplake.llm.batches import GOLDEN_RATIO_64, sliding_uint64, find_run_offsets

POSITIONS_AT_ONCE = 1 << 15
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of windows that start in [`first`, `stop`), belong to `text` and share the same `anchor`."""

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, choices: int
) -> AnchorRuns:
    """Find the anchor runs in the texts delimited by `offsets`, with `choices` candidate positions per window.

    Every window in a run contains the `window_size - choices + 1` bytes starting at the anchor. The average run
    length is about `choices / 2`.
    """
    hashed_bytes = min(8, window_size - choices + 1)
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(data) - window_size + 1, POSITIONS_AT_ONCE):
        keys = sliding_uint64(
            data[chunk_start : chunk_start + POSITIONS_AT_ONCE + choices + 7]
        ) << (64 - 8 * hashed_bytes)
        keys = ((keys * GOLDEN_RATIO_64) & ~LOW_32_BITS_MASK) | np.arange(
            len(keys), dtype=np.uint64
        )
        min_keys = _sliding_minimum(keys, choices)[:POSITIONS_AT_ONCE]
        run_offsets = find_run_offsets(min_keys)[:-1]
        run_starts.append(chunk_start + run_offsets)
        anchors.append(
            chunk_start + (min_keys[run_offsets] & LOW_32_BITS_MASK).astype(np.int64)
        )
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    text_stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(
        np.concatenate([run_starts, offsets, text_stops]), kind="stable"
    )
    text_idx = np.searchsorted(offsets[1:-1], split_points[:-1], "right")
    is_valid = split_points[:-1] < np.minimum(split_points[1:], text_stops[text_idx])
    starts = split_points[:-1][is_valid]
    return AnchorRuns(
        text_idx[is_valid],
        anchors[np.searchsorted(run_starts, starts, "right") - 1],
        starts,
        split_points[1:][is_valid],
    )


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    if not len(starts):
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
