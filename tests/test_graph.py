import numpy as np

from tests.checking import assert_same_rows, collect_rows, get_sql_rows
from tests.records import app, app_trips, create_df
from triplake.graph import queries
from triplake.graph.communities import detect_communities
from triplake.graph.pagerank import pagerank
from triplake.graph.paths import find_fastest_paths

ROUTES = "SELECT pickup_location_id, dropoff_location_id FROM trips"


def build_adjacency_matrix(routes):
    zones = sorted({zone for route in routes for zone in route})
    adjacency = np.zeros((len(zones), len(zones)))
    np.add.at(adjacency, tuple(np.searchsorted(zones, routes).T), 1)
    np.fill_diagonal(adjacency, 0)
    return zones, adjacency


def reference_pagerank(routes):
    zones, adjacency = build_adjacency_matrix(routes)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    num_zones = len(zones)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_zones
    )
    scores = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    return list(
        zip(
            zones,
            map(int, adjacency.sum(axis=1)),
            map(int, adjacency.sum(axis=0)),
            map(float, scores),
        )
    )


def test_pagerank_matches_linear_system_solution(spark, sample_dir):
    assert_same_rows(
        queries.zone_pagerank(spark, sample_dir),
        reference_pagerank(get_sql_rows(sample_dir, ROUTES)),
    )


def test_pagerank_handles_dangling_nodes_closed_cycle_and_isolated_zone(spark):
    routes = [(1, 2), (1, 2), (1, 3), (3, 4), (4, 3), (5, 5), (6, 1), (1, 1)]
    trips_df = app_trips(spark, [app(route=route) for route in routes])

    assert_same_rows(pagerank(trips_df), reference_pagerank(routes))


def test_fastest_paths_handle_long_chains_and_break_ties_by_fewest_hops(spark):
    chain = [(zone, zone + 1, 100) for zone in range(12)]
    edges_df = spark.createDataFrame(
        [*chain, (0, 2, 200), (0, 12, 5000)],
        "source bigint, target bigint, seconds bigint",
    )
    paths = {
        (source, target): rest
        for source, target, *rest in collect_rows(find_fastest_paths(edges_df))
    }

    assert set(paths) == {
        (source, target) for target in range(13) for source in range(target)
    }
    assert (paths[0, 2], paths[1, 12], paths[0, 12]) == (
        [200, 1, 200],
        [1100, 11, None],
        [1200, 11, 5000],
    )


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    zones, adjacency = build_adjacency_matrix(
        [route for route in get_sql_rows(data_dir, ROUTES) if route[0] != route[1]]
    )
    weights = adjacency + adjacency.T
    modularity_matrix = (
        weights - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    ) / weights.sum()

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    result = sorted(collect_rows(queries.zone_communities(spark, data_dir)))
    labels = np.array([row[2] for row in result])
    min_zone_ids = [zones[np.argmax(labels == label)] for label in labels]
    expected = zip(
        zones,
        map(int, weights.sum(axis=0)),
        min_zone_ids,
        [float(compute_modularity(labels))] * len(zones),
    )
    assert_same_rows(result, list(expected))

    boroughs = dict(get_sql_rows(data_dir, "SELECT locationid, borough FROM zones"))
    assert compute_modularity(labels) >= compute_modularity(
        np.array([hash(boroughs.get(zone)) for zone in zones])
    )
    modularity_gains = (
        modularity_matrix - np.diag(np.diag(modularity_matrix))
    ) @ np.equal.outer(labels, labels)
    assert 2 * (modularity_gains.max(axis=1) - np.diag(modularity_gains)).max() <= 1e-6
    assert_same_rows(queries.zone_communities(spark, data_dir), result)


def test_symmetric_zone_pairs_merge_instead_of_oscillating(spark):
    trips_df = app_trips(spark, [app(route=(1, 2)), app(route=(3, 4))])
    zones_df = create_df(
        spark,
        "zones",
        [{"locationid": zone, "borough": f"Borough {zone}"} for zone in (1, 2, 3, 4)],
    )

    assert_same_rows(
        detect_communities(trips_df, zones_df),
        [(1, 1, 1, 0.5), (2, 1, 1, 0.5), (3, 1, 3, 0.5), (4, 1, 3, 0.5)],
    )


def test_zones_missing_from_lookup_are_grouped_without_global_window(spark, capsys):
    trips_df = app_trips(
        spark, [app(route=(1_000, zone)) for zone in range(1_001, 1_301)]
    )
    communities_df = detect_communities(trips_df, create_df(spark, "zones", []))
    communities_df.explain()

    assert "Window" not in capsys.readouterr().out
    assert_same_rows(
        communities_df.select("location_id", "community_id"),
        [(zone, 1_000) for zone in range(1_000, 1_301)],
    )
