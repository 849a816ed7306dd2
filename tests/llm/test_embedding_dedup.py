import math

import numpy as np
import pytest

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    read_test_table,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from triplake.llm.embedding_dedup import embedding_components
from triplake.llm.queries import embedding_near_copies

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_components(rows, threshold=0.93):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(roots, adjacency.sum(1).tolist())
    ]


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_test_table(sample_dir, "embeddings")
    ]

    assert_same_rows(
        embedding_near_copies(spark, sample_dir), brute_force_components(rows)
    )


def test_counts_each_edge_once_with_chains_duplicates_and_skewed_cell(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((400, 24)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.995) for _ in range(300)] + [
        vectors[0]
    ] * 20
    chain = [vectors[1]]
    for _ in range(60):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.96))
    rows = [(vector.tolist(), i % 2) for i, vector in enumerate(vectors)] + [
        (v.tolist(), 0) for v in chain
    ]
    rows = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]

    assert_same_rows(
        embedding_components(table(spark, SCHEMA, rows), cell_rows=32),
        brute_force_components(rows),
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_threshold_without_false_positives(spark, recall):
    rng = np.random.default_rng(2)
    anchors = rng.standard_normal((2_000, 64))
    neighbors = [
        make_vector_at_cosine(rng, anchor, 0.93 + (1e-9 if i < 1_000 else -1e-9))
        for i, anchor in enumerate(anchors)
    ]
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate([*anchors, *neighbors])
    ]
    duplicates_df = embedding_components(
        table(spark, SCHEMA, rows), recall=recall, cell_rows=512
    ).filter("NOT kept")

    edges = collect_rows(duplicates_df.select("component_id", "vec_id"))
    assert set(edges) <= {(vec_id, vec_id + 2_000) for vec_id in range(1_000)}
    assert len(edges) >= 1_000 * recall - 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0, 1.0, 0.0], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (None, [1.0, 1.0], 0),
        (31, [1e300, 1e300], 0),
        (30, [1e-300, 1e-300], 0),
        *[(32, [1.0, 1.0], 0)] * 2,
    ]
    rows += [(40, [1.0] * 5_000, 0), (41, [2.0] * 5_000, 0)]
    components_df = embedding_components(
        with_conflicting_columns(table(spark, SCHEMA, rows), "n_links", "kept")
    )

    connected = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        *[(32, 3, 30, False)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_same_rows(components_df, singletons + connected)
