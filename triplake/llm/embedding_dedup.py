"""Near-duplicate detection for embeddings by collision counting, based on query-aware LSH (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors collide in a
projection if one falls in a window centred on the other. Similar pairs collide in most projections and others in
few, so only pairs with enough collisions are compared exactly. The required count is calibrated to the target
recall at the similarity threshold.

A window covers a fixed fraction of all vectors, so counting over a whole group would be quadratic. Large groups are
therefore partitioned by random hyperplanes into cells (LSH buckets) of roughly equal size, using as many independent
hash tables (`cuts`) as the recall requires. Collisions are counted within cells, and oversized cells are split
into tiles.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import flatten_lists
from triplake.llm.components import connected_components, merge_labels
from triplake.llm.frames import left_join_results, with_computed_columns
from triplake.sources.scratch import stage_and_measure, staged

# Window half-width, in standard deviations of the projected difference between a pair at the threshold.
WINDOW = 1.5
QUERIES_AT_ONCE, NUMBERS_AT_ONCE = 128, 1 << 20
TILE_RESULT_SCHEMA = pa.schema(
    {
        "point": pa.int64(),
        "n_links": pa.int64(),
        "node": pa.int64(),
        "other": pa.int64(),
    }
)


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    projections: int = 40,
    cell_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vec_id`, `embedding` and `label`.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, more similar pairs with higher
    probability, and pairs below it are never linked. `component_id` is the smallest id in the connected component,
    and that vector is marked `kept`.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite value. Rows with a null id are kept. Identical vectors, including duplicate rows, are linked to each
    other and deduplicated before the search. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1 or not 1 <= cell_rows <= 8_192:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and cell_rows between 1 and 8192"
        )
    # Split the false-negative budget evenly between cell assignment and collision counting.
    miss_rate = (1 - recall) / 2
    group_key = F.struct("label", F.size("embedding").alias("length"))
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("low"),
        F.xxhash64("embedding", "label").alias("high"),
    )
    keyed_df = vectors.select(
        "vec_id",
        "embedding",
        group_key.alias("group"),
        F.when(_is_valid_vector(), digest).alias("digest"),
    )
    points = keyed_df.filter("digest IS NOT NULL").groupBy(
        "digest", "group", "embedding"
    )
    points = points.agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
    )
    points = staged(points.withColumn("point", F.monotonically_increasing_id()))

    search = partial(
        _search_tile,
        threshold,
        projections,
        required_collisions(projections, miss_rate),
        seed,
    )
    tiles = _assign_tiles(
        _assign_cells(points, threshold, miss_rate, cell_rows, seed), 2 * cell_rows
    ).groupBy("cell", "low", "high")
    matches = staged(
        tiles.applyInArrow(
            lambda tile: search(tile), "point long, n_links long, node long, other long"
        )
    )

    link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.select("node", "other"))
    results = (
        points.join(link_counts, "point", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return left_join_results(keyed_df, F.col("digest"), results, row_bytes=96).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def required_collisions(projections: int, miss_rate: float) -> int:
    """Return the highest collision count that a pair at the threshold misses with probability at most `miss_rate`."""
    p_collision = erf(WINDOW / sqrt(2))
    pmf = [
        comb(projections, n) * p_collision**n * (1 - p_collision) ** (projections - n)
        for n in range(projections)
    ]
    return int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _assign_cells(
    points: DataFrame, threshold: float, miss_rate: float, cell_rows: int, seed: int
) -> DataFrame:
    """Return one row per point and hash table, with its `cell` and its hash codes in all `earlier` tables."""
    depth = F.greatest(F.ceil(F.log2(F.count("*") / cell_rows)), F.lit(0)).cast("int")
    depths, metrics = stage_and_measure(
        points.groupBy("group").agg(depth.alias("depth")), most=F.max("depth")
    )
    max_depth = metrics["most"] or 0
    p_same_side = 1 - acos(threshold) / pi
    table_counts = [
        ceil(log(miss_rate) / log(1 - p_same_side**planes)) if planes else 1
        for planes in range(max_depth + 1)
    ]

    points = left_join_results(
        points,
        F.col("group"),
        depths,
        F.octet_length(F.col("group").cast("string")) + 64,
    )
    points = with_computed_columns(
        points,
        F.col("embedding"),
        partial(_hash_by_hyperplanes, table_counts[-1], max_depth, seed),
        "sides array<long>",
    )
    signatures = F.slice("sides", 1, F.lit(table_counts)[F.col("depth")])
    points = points.withColumn(
        "codes",
        F.transform(
            signatures, lambda signature: signature % F.pow(2, "depth").cast("long")
        ),
    )
    return points.select("*", F.posexplode("codes").alias("cut", "code")).select(
        F.struct("group", "cut", "code").alias("cell"),
        F.slice("codes", 1, F.col("cut")).alias("earlier"),
        *("point", "node", "copies", "embedding"),
    )


def _assign_tiles(cells: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition oversized cells into blocks. Each tile compares blocks `low` and `high`, which may be equal."""
    oversized = (
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    cells = left_join_results(
        cells,
        F.col("cell"),
        oversized,
        F.octet_length(F.col("cell").cast("string")) + 96,
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("point"), n_blocks).alias("block")
    cells = cells.select(
        "*", block, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner")
    )
    return cells.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _normalise_vectors(lists: pa.ListArray) -> np.ndarray:
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_by_hyperplanes(
    cuts: int, planes: int, seed: int, lists: pa.ListArray
) -> list:
    """Compute each vector's signature in each hash table, with one sign bit per hyperplane."""
    lengths = np.diff(flatten_lists(lists)[1])
    signatures = np.zeros((len(lists), cuts), np.int64)
    for length in np.unique(lengths):
        normals = np.random.default_rng([seed, 0]).standard_normal(
            (length, cuts * planes)
        )
        sign_bits = _normalise_vectors(lists.filter(lengths == length)) @ normals > 0
        signatures[lengths == length] = sign_bits.reshape(
            len(sign_bits), cuts, planes
        ) @ (1 << np.arange(planes))
    return [list(signatures)]


def _search_tile(
    threshold: float, projections: int, required: int, seed: int, tile: pa.Table
) -> pa.Table:
    """For each linked point in the tile, return its number of linked vectors and one edge to its component."""
    tile = tile.sort_by("block").combine_chunks().to_batches()[0]
    vectors = _normalise_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    earlier_codes = (
        tile["earlier"].flatten().to_numpy().reshape(len(tile), len(tile["earlier"][0]))
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    projected = (
        np.random.default_rng([seed, 1]).standard_normal(
            (projections, vectors.shape[1])
        )
        @ vectors.T
    )
    radius = WINDOW * sqrt(2 - 2 * threshold)

    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for left, right in _find_candidate_pairs(
        projected, radius, required, (blocks == low).sum(), (blocks < high).sum()
    ):
        # Count each pair only in the first hash table where both points share a cell.
        is_new = (earlier_codes[left] != earlier_codes[right]).all(axis=1)
        left, right = left[is_new], right[is_new]
        is_match = _cosine_similarities(vectors, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        labels = merge_labels(labels, left, right)
    nodes = tile["node"].to_numpy()
    return pa.table(
        [tile["point"], n_links, nodes, nodes[labels]], schema=TILE_RESULT_SCHEMA
    ).filter(n_links > 0)


def _find_candidate_pairs(
    projected: np.ndarray,
    radius: float,
    required: int,
    n_queries: int,
    first_target: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs `i < j` with at least `required` collisions, where `i < n_queries` and `j >= first_target`."""
    centers = projected[:, :n_queries]
    targets = projected[:, first_target:]
    order = np.argsort(targets, axis=1)
    sorted_targets = np.take_along_axis(targets, order, axis=1)
    ranks = np.argsort(order, axis=1).astype(np.uint16)
    lows, highs = (
        np.array(
            [
                np.searchsorted(row, edges)
                for row, edges in zip(sorted_targets, centers + offset)
            ],
            np.uint16,
        )
        for offset in (-radius, radius)
    )
    for start in range(0, n_queries, QUERIES_AT_ONCE):
        chunk = slice(start, start + QUERIES_AT_ONCE)
        n_skipped = max(start - first_target, 0)
        collisions = np.zeros(
            (lows[:, chunk].shape[1], ranks.shape[1] - n_skipped),
            np.min_scalar_type(len(projected)),
        )
        for rank, low, high in zip(
            ranks[:, n_skipped:], lows[:, chunk, None], highs[:, chunk, None]
        ):
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            collisions += (rank - low < high - low).view(np.uint8)
        left, right = np.nonzero(collisions >= required)
        left = left + start
        right = right + n_skipped + first_target
        yield left[left < right], right[left < right]


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = len(left) * vectors.shape[1] // NUMBERS_AT_ONCE + 1
    chunks = zip(np.array_split(left, n_chunks), np.array_split(right, n_chunks))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
            for left_idx, right_idx in chunks
        ]
    )
