"""SimHash near-duplicate detection, using a grid range join on the popcounts of fingerprint segments.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one bit moves
the point by one step, so Manhattan distance is a lower bound on Hamming distance. Only fingerprints in grid
cells within `max_distance` of each other are candidate pairs, and those are then compared exactly.

To distribute the join, the axes are split into `max_distance + 2` groups. Near-duplicates differ in at most
`max_distance` groups, so they share a slab: the set of cells with equal coordinates in some pair of groups.
Rows are partitioned by slab, so each task receives complete slabs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import as_bytes, concat_ranges, slice_by_size, rebatch_by_key
from triplake.llm.components import connected_components, merge_labels
from triplake.llm.frames import (
    Batches,
    left_join_results,
    document_key,
    map_batches,
    with_computed_columns,
)
from triplake.sources.scratch import stage_and_measure, staged

SHINGLE_SEED = 42
PAIRS_PER_BATCH = SLAB_ROWS = 1 << 20


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits in a long) and `component_id` for every row.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`, and
    `component_id` is the smallest `doc_id` in the connected component. `segments` doesn't affect the result: more
    segments give sparser cells but more neighbours. By default it is derived from the number of distinct fingerprints.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    A row with a null id gets a fingerprint and a null component, and is excluded from matching. Other columns are
    ignored, and empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance, segments).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int | None = None,
) -> DataFrame:
    """Drop rows that `simhash_components` connects to a smaller `doc_id`, preserving all columns.

    Among rows with the same id and text, an arbitrary one is kept. Rows with a null id are always kept.
    """
    labelled = _assign_components(docs, shingle_words, max_distance, segments).filter(
        "doc.doc_id IS NOT NULL"
    )
    doc_counts = labelled.groupBy(
        "doc", F.expr("component_id < doc.doc_id").alias("is_copy")
    ).count()
    keyed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    flagged = left_join_results(
        keyed, F.col("doc"), doc_counts.filter("is_copy OR count > 1").drop("count")
    )
    deduplicated = flagged.filter("NOT is_copy").dropDuplicates(["doc"])
    return flagged.filter("is_copy IS NULL").unionByName(deduplicated).select("row.*")


def choose_segment_count(n_points: int, max_distance: int) -> int:
    """Choose the fewest segments that keep the largest slab's expected size within `SLAB_ROWS`, assuming random fingerprints."""
    for segments in (16, 32):
        bits = 64 // segments
        n_fixed_axes = 2 * (segments // (max_distance + 2))
        if (
            n_fixed_axes
            and n_points * (comb(bits, bits // 2) / 2**bits) ** n_fixed_axes
            <= SLAB_ROWS
        ):
            return segments
    return 64


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return edges with the same connectivity as all near-duplicate pairs, given rows of `node` and distinct `fingerprint`."""
    if not 0 <= max_distance <= segments - 2 <= 62:
        raise ValueError(
            "segments must lie between max_distance + 2 and 64, and max_distance can't be negative"
        )
    grid = _Grid(segments, max_distance)
    popcounts = [
        F.bit_count(F.col("fingerprint").bitwiseAND(int(mask)))
        for mask in grid.masks.view(np.int64)
    ]
    slab_keys = [
        F.xxhash64(F.lit(scheme_id), *[popcounts[axis] for axis in axes])
        for scheme_id, axes in enumerate(grid.fixed_axes)
    ]
    exploded = points.select(
        "node", "fingerprint", F.posexplode(F.array(*slab_keys)).alias("cut", "slab")
    )
    return map_batches(
        exploded.repartition("slab").sortWithinPartitions("slab"),
        grid.join,
        "node long, other long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int | None
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    keyed = docs.select(document_key().alias("doc"), "text")
    hashed = with_computed_columns(
        keyed,
        F.col("text"),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )
    hashed = staged(hashed.drop("text"))
    # Collapse all documents with the same fingerprint into a single point.
    points = (
        hashed.filter("doc.doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc.doc_id").alias("node"))
    )
    points, metrics = stage_and_measure(points, count=F.count("*"))
    if segments is None:
        segments = choose_segment_count(metrics["count"], max_distance)
    components = connected_components(
        find_near_duplicate_edges(points, max_distance, segments)
    )
    labelled = points.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return left_join_results(hashed, F.col("fingerprint"), labelled).withColumn(
        "component_id", F.when(F.col("doc.doc_id").isNotNull(), F.col("component_id"))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Compute SimHash fingerprints by a strict per-bit majority vote over shingle hashes. Only A-Z are lowercased."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_bytes(texts).to_pylist()):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                ),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


class _Grid:
    """A grid of unit cells over the popcount space, with the offsets from a cell to its neighbours.

    A cell id is a linear hash of its coordinates, so each neighbour offset adds a constant to it. Each slab
    partitioning scheme (the `cut` column) handles the offsets that stay within its slabs and that no earlier
    scheme covers.
    """

    def __init__(self, segments: int, max_distance: int):
        boundaries = [64 * segment // segments for segment in range(segments + 1)]
        self.masks = np.array(
            [(1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])],
            np.uint64,
        )
        self.strides = np.random.default_rng(0).integers(
            1 << 64, size=segments, dtype=np.uint64
        )
        self.max_distance = max_distance
        axis_groups = np.array_split(np.arange(segments), max_distance + 2)
        self.fixed_axes = [
            np.concatenate(pair) for pair in combinations(axis_groups, 2)
        ]
        # Edges are undirected, so keep only one of each pair of opposite offsets.
        offsets = np.array(
            [
                offset
                for offset in _manhattan_ball(segments, max_distance)
                if offset >= (0,) * segments
            ]
        )
        self.steps = []
        for axes in self.fixed_axes:
            within_slab = ~offsets[:, axes].any(axis=1)
            self.steps.append(offsets[within_slab].astype(np.uint64) @ self.strides)
            offsets = offsets[~within_slab]

    def join(self, batches: Batches) -> Iterator[list[np.ndarray]]:
        for batch in rebatch_by_key(batches, "slab"):
            nodes = batch["node"].to_numpy()
            scheme_ids = batch["cut"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            cells = np.bitwise_count(fingerprints[:, None] & self.masks) @ self.strides
            labels = np.arange(len(batch))
            for scheme_id, offsets in enumerate(self.steps):
                for left, right in _iter_neighbour_pairs(
                    cells, np.flatnonzero(scheme_ids == scheme_id), offsets
                ):
                    is_match = (
                        np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                        <= self.max_distance
                    )
                    labels = merge_labels(labels, left[is_match], right[is_match])
            is_merged = labels != np.arange(len(batch))
            yield [nodes[is_merged], nodes[labels[is_merged]]]


def _manhattan_ball(n_axes: int, radius: int) -> Iterator[tuple[int, ...]]:
    if not n_axes or not radius:
        yield (0,) * n_axes
        return
    for offset in range(-radius, radius + 1):
        for rest in _manhattan_ball(n_axes - 1, radius - abs(offset)):
            yield offset, *rest


def _iter_neighbour_pairs(
    cells: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of `rows` whose cell ids differ by one of `offsets`, in batches of bounded size."""
    rows = rows[np.argsort(cells[rows])]
    unique_cells, cell_starts, cell_sizes = np.unique(
        cells[rows], return_index=True, return_counts=True
    )
    for row_slice in slice_by_size(np.full(len(rows), len(offsets)), PAIRS_PER_BATCH):
        neighbour_cells = offsets[:, None] + cells[rows[row_slice]]
        cell_indices = np.searchsorted(unique_cells, neighbour_cells).clip(
            max=len(unique_cells) - 1
        )
        is_occupied = unique_cells[cell_indices] == neighbour_cells
        sources = rows[row_slice][np.nonzero(is_occupied)[1]]
        cell_indices = cell_indices[is_occupied]
        for pair_slice in slice_by_size(cell_sizes[cell_indices], PAIRS_PER_BATCH):
            targets = cell_indices[pair_slice]
            yield np.repeat(sources[pair_slice], cell_sizes[targets]), rows[
                concat_ranges(cell_starts[targets], cell_sizes[targets])
            ]
