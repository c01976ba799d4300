"""Test neighbour search and components against brute force; dense points force cell subdivision."""

import math
import random

import pytest

from foregauge.operators.components import connected_components
from foregauge.operators.spatial import (
    SMALL_CELL_THRESHOLD,
    cluster_by_distance,
    find_nearest_city,
)
from foregauge.schemas import DIM_CITIES, LOCATION_KEY
from tests.building import city, make_dataframe, values


def compute_distance_metres(point_a, point_b) -> int:
    """Compute great-circle distance from unit vectors, independently of the library's formula."""
    vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, point) for point in (point_a, point_b))
    ]
    return round(2 * 6_371_000 * math.asin(min(1, math.dist(*vectors) / 2)))


def generate_points(seed: int, count: int, degrees: float) -> list[tuple[float, float]]:
    """Generate random points around the origin, the antimeridian and the North Pole."""
    rng = random.Random(seed)

    def sample_offset():
        return rng.uniform(-degrees, degrees)

    points = [(sample_offset(), sample_offset()) for _ in range(count)]
    points += [
        (-16 + sample_offset(), sample_offset() % 360 - 180) for _ in range(count)
    ]
    return points + [
        (90 - abs(sample_offset()), rng.uniform(-180, 180)) for _ in range(count)
    ]


def create_cities(spark, points):
    return make_dataframe(
        spark,
        DIM_CITIES,
        [city(city_id, None, point) for city_id, point in enumerate(points)],
    )


@pytest.mark.parametrize("small_cell", [SMALL_CELL_THRESHOLD, 4])
def test_nearest_city_matches_brute_force(spark, small_cell):
    submillimetre_cluster = [(40 + step * 1e-10, 40.0) for step in range(9)]
    city_points = (
        generate_points(1, 60, 0.2)
        + submillimetre_cluster
        + [(-50.0, 10.1), (-50.0, 9.9)]
    )
    query_points = generate_points(2, 30, 0.5) + [(40.01, 40.0), (-50.0, 10.0)]
    nearest_by_point = {
        point: min(
            (compute_distance_metres(point, city_point), city_id)
            for city_id, city_point in enumerate(city_points)
        )
        for point in query_points
    }
    expected = sorted(
        (*point, *nearest)
        for point, nearest in nearest_by_point.items()
        if nearest[0] <= 25_000
    )
    assert 10 < len(expected) < len(query_points)

    query_df = create_cities(spark, query_points).select(LOCATION_KEY)
    nearest_df = find_nearest_city(
        query_df, create_cities(spark, city_points), 25_000, small_cell
    )
    assert values(nearest_df, *LOCATION_KEY, "distance_m", "city_id") == expected


@pytest.mark.parametrize("small_cell", [SMALL_CELL_THRESHOLD, 2])
def test_distance_clusters_match_brute_force(spark, small_cell):
    rng = random.Random(3)
    points = [
        (lat - rng.uniform(0, 0.012), lon + rng.uniform(0, 0.012))
        for lat, lon in generate_points(4, 14, 0.08)
        for _ in range(10)
    ]
    degrees_per_metre = math.degrees(1 / 6_371_000)
    points += [
        (30 + distance * degrees_per_metre, 30.0) for distance in (0, 3000.4, 6001)
    ]

    expected = []
    for point in points:
        nearby_clusters = [
            cluster
            for cluster in expected
            if any(compute_distance_metres(point, member) <= 3000 for member in cluster)
        ]
        expected = [
            cluster for cluster in expected if cluster not in nearby_clusters
        ] + [{point}.union(*nearby_clusters)]

    points_by_cluster = {}
    for row in cluster_by_distance(
        create_cities(spark, points), 3000, small_cell
    ).collect():
        points_by_cluster.setdefault(row.group, set()).add(
            (row.latitude, row.longitude)
        )
    assert sorted(map(sorted, points_by_cluster.values())) == sorted(
        map(sorted, expected)
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(5).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(3000, leaf) for leaf in range(2000, 2300)],
        (9999, 9999),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:5], "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 1000)]
    assert values(components_df) == expected + [
        (node, 2000) for node in [*range(2001, 2300), 3000]
    ]
