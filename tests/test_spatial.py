"""Tests for time zone lookups, distance searches and graph operators against brute-force references."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from chargelake import schemas
from chargelake.geo.neighbours import count_nearby_competitors
from chargelake.operators.curve import with_curve_position
from chargelake.operators.graphs import connected_components, shortest_paths
from chargelake.operators.grid import join_within_distance
from chargelake.operators.proximity import PointIndex
from chargelake.operators.zones import ZoneIndex
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.odd_tables import POLYGONS
from tests.support.rows import make_dataframe

POINT_SCHEMA = "id bigint, latitude double, longitude double"
RADIUS_KM = 1.0


@pytest.fixture(scope="module")
def points() -> list[tuple[int, float, float]]:
    """Generate enough points for three index levels: dense, sparse, antimeridian, polar and global samples."""
    rng, coords = Random(3), []
    for count, lat, lon, stddev in (
        (500, 40, -100, 0.008),
        (300, 40.1, -100, 0.1),
        (100, -17, 180, 0.02),
    ):
        coords += [
            (rng.gauss(lat, stddev), (rng.gauss(lon, stddev) + 180) % 360 - 180)
            for _ in range(count)
        ]
    coords += [(rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(50)]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(76)]
    return [(i - 500, *point) for i, point in enumerate(coords)]


@pytest.fixture(scope="module")
def distances(points) -> dict[tuple[int, int], float]:
    return {
        (a[0], b[0]): brute_force.distance_km(a[1:], b[1:])
        for a in points
        for b in points
    }


@pytest.fixture(scope="module", params=["spark", "strained"])
def index(request, points) -> PointIndex:
    return PointIndex.build(
        make_dataframe(request.getfixturevalue(request.param), POINT_SCHEMA, points)
    )


def test_skewed_probes_are_distributed_across_tasks_without_broadcast(strained, points):
    session = strained.newSession()
    for key, value in {
        **strained.conf.getAll,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        if key.startswith("spark.chargelake") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    probes_df = make_dataframe(
        session, POINT_SCHEMA, [(i, *points[-1][1:]) for i in range(600)]
    )
    pairs_df = PointIndex.build(
        make_dataframe(session, POINT_SCHEMA, points[-76:])
    ).pairs_within(probes_df, RADIUS_KM)
    rows_per_task = Counter(
        pairs_df.selectExpr("spark_partition_id()").collect()
    ).values()
    assert sum(rows_per_task) == 600 and max(rows_per_task) < 300


def test_pairs_within_distance_match_brute_force(index, distances):
    actual_df = index.pairs_within(index.points, 0.2).selectExpr(
        "id", "point.id AS other", "distance_km"
    )
    assert_rows_equal(
        actual_df,
        [(*pair, distance) for pair, distance in distances.items() if distance <= 0.2],
    )


def test_finds_nearest_neighbours_at_any_distance_without_cross_join(
    index, points, distances
):
    ids = [point[0] for point in points]
    nearest = {
        src: sorted((distances[src, dst], dst) for dst in ids if dst != src)[:3]
        for src in ids
    }
    actual_df = index.nearest(index.points, 3).selectExpr(
        "id", "place", "distance_km", "point.id AS other"
    )
    assert_rows_equal(
        actual_df,
        [
            (src, rank, *pair)
            for src in ids
            for rank, pair in enumerate(nearest[src], 1)
        ],
    )
    assert "NestedLoop" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)


def test_cover_contains_each_point_within_radius_exactly_once(index, distances):
    cover = index.cover(index.points, RADIUS_KM)
    group_pairs_df = cover.groups.join(cover.members, "node").selectExpr(
        "id", "point.id AS other"
    )
    assert not group_pairs_df.isEmpty()
    actual_df = group_pairs_df.union(cover.others.select("id", "point.id"))
    assert_rows_equal(
        actual_df,
        [pair for pair, distance in distances.items() if distance <= RADIUS_KM],
    )


def test_counts_competitors_in_dense_cluster_with_many_operators(
    any_session, points, distances
):
    operators = {
        point_id: [None, "big", f"small {point_id % 200}"][point_id % 3]
        for point_id, _, _ in points
    }
    rows = [
        {
            "location_id": point_id,
            "source_location_id": str(point_id),
            "operator": operators[point_id],
        }
        | {"latitude": lat, "longitude": lon}
        for point_id, lat, lon in points
    ]
    expected = []
    for site, site_operator in operators.items():
        nearby_operators = [
            operators[other]
            for other in operators
            if other != site and distances[site, other] <= RADIUS_KM
        ]
        competitors = [
            operator
            for operator in nearby_operators
            if operator not in (None, site_operator)
        ]
        expected.append(
            (site, len(nearby_operators), len(competitors), len(set(competitors)))
        )
    assert_rows_equal(
        count_nearby_competitors(
            make_dataframe(any_session, schemas.LOCATION, rows), RADIUS_KM
        ),
        expected,
    )


def test_links_yield_same_components_as_all_pairs_within_radius(index, distances):
    expected = brute_force.find_connected_components(
        pair for pair, distance in distances.items() if distance <= RADIUS_KM
    )
    assert (
        brute_force.find_connected_components(
            index.links(index.points, RADIUS_KM).distinct().collect()
        )
        == expected
    )


def test_link_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(5000).selectExpr(
        "id", "40 + id % 70 * 1e-6 AS latitude", "id % 71 * 1e-6 AS longitude"
    )
    assert PointIndex.build(cluster_df).links(cluster_df, 0.05).count() < 5 * 5000


def test_grid_join_finds_all_pairs_within_distance(spark, points, distances):
    points_df = make_dataframe(spark, POINT_SCHEMA, points)
    actual_df = join_within_distance(
        points_df, points_df.filter("id % 50 = 0"), 3.0
    ).selectExpr("id", "near.id AS other", "distance_km")
    assert_rows_equal(
        actual_df,
        [
            (*pair, distance)
            for pair, distance in distances.items()
            if pair[1] % 50 == 0 and distance <= 3.0
        ],
    )


def test_consecutive_curve_positions_are_adjacent_cells(spark):
    cell_width = 360 / 64
    centre_exprs = (
        f"({cell} + 0.5D) * {cell_width} - 180" for cell in ("id DIV 64", "id % 64")
    )
    cells_df = (
        spark.range(64 * 64).selectExpr(*centre_exprs).toDF("latitude", "longitude")
    )
    ordered_cells = (
        with_curve_position(cells_df, "curve").orderBy("curve").drop("curve").collect()
    )
    assert all(math.dist(a, b) == cell_width for a, b in pairwise(ordered_cells))


def test_timezone_lookup_handles_boundaries_holes_and_invalid_coordinates(any_session):
    cases = {
        (45.0, -105.0): "West",
        (40.0, -100.0): "East",
        (30.0, -110.0): "West",
        (50.0, -95.0): "None",
        (40.0, -90.0): "None",
        (42.5, -107.5): "None",
        (43.0, -107.5): "West",
        (35.0, -104.0): "Claimed",
        (None, -105.0): "None",
        (math.nan, -105.0): "None",
        (45.0, -math.inf): "None",
    }
    zone_index = ZoneIndex.build(
        make_dataframe(any_session, schemas.ZONE_POLYGON_SCHEMA, POLYGONS)
    )
    actual_df = zone_index.with_timezone(
        make_dataframe(any_session, "north double, east double", cases), "north", "east"
    )
    assert_rows_equal(actual_df, [(*point, zone) for point, zone in cases.items()])


def test_connected_components_of_long_chain_and_star_graphs(any_session):
    edges = [
        *((n, n + 1) for n in range(120)),
        *((500, n) for n in range(-40, -1)),
        (700, 701),
        (701, 700),
        (9, 9),
    ]
    actual_df = connected_components(
        make_dataframe(any_session, "a bigint, b bigint", edges)
    )
    assert_rows_equal(actual_df, brute_force.find_connected_components(edges).items())


def test_shortest_paths_minimise_each_cost_independently(any_session):
    edges = [*((n, n + 1, 1, 1.0) for n in range(6)), (0, 6, 1, 50.0), (8, 0, 1, 1.0)]
    edges_df = make_dataframe(
        any_session, "vertex bigint, neighbour bigint, hops int, length double", edges
    )
    actual_df = shortest_paths(
        make_dataframe(any_session, "vertex bigint", [(0,)]),
        edges_df,
        ["hops", "length"],
    )
    assert_rows_equal(actual_df, [*((n, n, float(n)) for n in range(6)), (6, 1, 6.0)])
