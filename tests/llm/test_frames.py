"""Tests for the utilities shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import reference_connected_components, table
from triplake.llm import frames
from triplake.llm.batches import slice_by_size, rebatch_by_key
from triplake.llm.components import connected_components, merge_labels


@pytest.mark.parametrize(("limit", "hinted"), [(640, True), (639, False)])
def test_broadcasts_results_only_within_size_limit(
    spark, monkeypatch, capsys, limit, hinted
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    joined_df = frames.left_join_results(
        spark.range(8, 12),
        F.col("id"),
        spark.range(10).selectExpr("id", "-id AS result"),
    )
    joined_df.explain(extended=True)

    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert_same_rows(joined_df, [(8, -8), (9, -9), (10, None), (11, None)])


def test_slice_by_size_respects_limit_and_isolates_oversized_items():
    assert list(slice_by_size(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1], [2, 2, 3], [3, 4])
    ]

    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 2, 2],
        [3, 3],
        [4],
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path = chance.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((499, leaf) for leaf in range(200, 499)), (7, 7)]
    edges += [
        (chance.randrange(500, 900), chance.randrange(500, 900)) for _ in range(200)
    ] * 2
    expected = reference_connected_components(range(900), edges)

    actual = dict(
        collect_rows(connected_components(table(spark, "a long, b long", edges)))
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
    assert merge_labels(np.arange(900), *np.array(edges).T).tolist() == list(
        expected.values()
    )
