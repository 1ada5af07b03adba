"""Test spatial, graph and similarity operators against brute-force implementations on small edge-case inputs."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from pingtrail import schemas
from pingtrail.operators import graphs, similarity
from pingtrail.operators.density import cluster_by_density
from pingtrail.operators.graphs import connected_components, shortest_paths
from pingtrail.operators.polygons import FenceIndex
from pingtrail.operators.proximity import find_k_nearest, find_pairs_within_radius
from pingtrail.operators.similarity import find_similar_sets
from pingtrail.operators.simplify import simplify_lines
from pingtrail.operators.skeleton import TILE_CELLS, build_skeleton_links
from pingtrail.settings import ROWS_PER_TASK, override_conf
from tests import brute_force
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows

DEGREES_PER_METRE = 1 / 111_195
WEIGHTED_CELLS_SCHEMA = "cell_row int, cell_col int, weight int"


def generate_random_points(rng, centre, half_width_metres, n_points):
    """Return random points in a square around a centre, wrapping longitudes at the antimeridian."""
    latitude, longitude = centre
    max_lon_offset = (
        half_width_metres * DEGREES_PER_METRE / math.cos(math.radians(latitude))
    )
    return [
        (
            latitude + rng.uniform(-1, 1) * half_width_metres * DEGREES_PER_METRE,
            (longitude + rng.uniform(-1, 1) * max_lon_offset + 180) % 360 - 180,
        )
        for _ in range(n_points)
    ]


def generate_edge_case_points(seed):
    """Return points covering a dense cluster, duplicates, both sides of the antimeridian, the pole and outliers."""
    rng = random.Random(seed)
    polar_points = [
        (
            90 - rng.choice([0, rng.uniform(0, 300)]) * DEGREES_PER_METRE,
            rng.uniform(-180, 180),
        )
        for _ in range(25)
    ]
    return [
        *generate_random_points(rng, (40, -90), 40, 80),
        *generate_random_points(rng, (40, -90), 700, 150),
        *[(0.0, 0.0)] * 12,
        *generate_random_points(rng, (-20, 180), 200, 40),
        *polar_points,
        *generate_random_points(rng, (0, 0), 8e6, 20),
    ]


def numbered(spark, points, id_col="id"):
    return make_df(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        f"{id_col} long, latitude double, longitude double",
    )


def test_pairs_within_radius_match_brute_force(any_spark):
    points = generate_edge_case_points(1)
    points_df = numbered(any_spark, points).withColumn("slot", F.col("id") % 2)
    expected = [
        (a % 2, a, b)
        for a, b in combinations(range(len(points)), 2)
        if a % 2 == b % 2 and brute_force.km(points[a], points[b]) <= 0.1
    ]
    assert_same_rows(
        rows(find_pairs_within_radius(points_df, ["slot"], "id", 0.1)), expected
    )


@pytest.mark.parametrize(("n_targets", "few"), [(400, 64), (400, 4), (2, 64), (0, 64)])
def test_k_nearest_finds_targets_at_any_distance(spark, n_targets, few):
    sites = generate_edge_case_points(2)[::4]
    targets = [point for point in generate_edge_case_points(3) if point[0] != 90][
        :n_targets
    ]
    actual_df = find_k_nearest(
        numbered(spark, sites, "site"),
        "site",
        numbered(spark, targets, "target"),
        "target",
        3,
        few,
    )
    expected = [
        (site_id, target_id, distance, rank)
        for site_id, site in enumerate(sites)
        for rank, (distance, target_id) in enumerate(
            sorted(
                (brute_force.km(site, target), i) for i, target in enumerate(targets)
            )[:3],
            start=1,
        )
    ]
    assert_same_rows(rows(actual_df), expected)


def test_k_nearest_terminates_on_coincident_targets(strained):
    pole_points = [(90.0, float(longitude)) for longitude in range(10)]
    actual_df = find_k_nearest(
        numbered(strained, [(89.0, 0.0)], "site"),
        "site",
        numbered(strained, pole_points),
        "id",
        2,
        few=3,
    )
    assert [distance for _, _, distance, _ in rows(actual_df)] == pytest.approx(
        [111.195] * 2, abs=1e-3
    )


def check_clusters(spark, points, few):
    clustered_df = cluster_by_density(
        numbered(spark, points), "id", 0.1, 5, few
    ).select("id", "is_core", "cluster")
    expected = brute_force.dbscan(dict(enumerate(points)), 0.1, 5)
    assert_same_rows(
        rows(clustered_df),
        [(point_id, *assignment) for point_id, assignment in expected.items()],
    )
    return {cluster for _, cluster in expected.values()}


def test_density_clusters_match_dbscan(any_spark):
    assert len(check_clusters(any_spark, generate_edge_case_points(4), few=32)) > 4


@pytest.mark.parametrize(("metres_apart", "n_clusters"), [(99.5, 1), (100.5, 2)])
def test_dense_clusters_merge_only_within_radius(spark, metres_apart, n_clusters):
    rng = random.Random(6)
    shift = metres_apart * DEGREES_PER_METRE / math.sqrt(2)
    parallel_line_points = [
        (offset + side * shift, 30 - offset + side * shift)
        for side in (0, 1)
        for offset in (rng.uniform(0, 40 * DEGREES_PER_METRE) for _ in range(60))
    ]
    assert len(check_clusters(spark, parallel_line_points, few=2)) == n_clusters


def test_point_in_polygon_handles_edges_and_vertices(any_spark):
    rng = random.Random(8)
    polygons = [
        [
            (rng.randint(-8, 8) / 8, rng.randint(-8, 8) / 8)
            for _ in range(rng.choice([4, 5, 9, 150]))
        ]
        for _ in range(10)
    ]
    points = [
        (row / 16, col / 16) for row in range(-18, 19, 1) for col in range(-18, 19, 3)
    ]
    fences_df = make_df(
        any_spark,
        [
            (fence_id, None, None, None, None, polygon)
            for fence_id, polygon in enumerate(polygons)
        ],
        schemas.GEOFENCES,
    )
    actual_df = (
        FenceIndex.build(fences_df)
        .containing(numbered(any_spark, points), ["id"])
        .select("id", "fence_id")
    )
    expected = [
        (point_id, fence_id)
        for fence_id, polygon in enumerate(polygons)
        for point_id, point in enumerate(points)
        if brute_force.in_polygon(point, polygon)
    ]
    assert_same_rows(rows(actual_df), expected)


def test_closed_polygon_with_two_distinct_vertices_contains_no_points(spark):
    fences_df = make_df(
        spark,
        [(1, None, None, None, None, [(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)])],
        schemas.GEOFENCES,
    )
    assert (
        FenceIndex.build(fences_df)
        .containing(numbered(spark, [(0.5, 0.5)]), ["id"])
        .isEmpty()
    )


def test_connected_components_handles_long_chain_star_and_random_edges(any_spark):
    rng = random.Random(9)
    chain = list(pairwise(rng.sample(range(-150, 150), 300)))
    edges = [
        *chain,
        *((1100, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
        *(rng.choices(range(2000, 2200), k=2) for _ in range(120)),
    ]
    actual_df = connected_components(
        make_df(any_spark, rng.sample(edges, len(edges)), "a long, b long"),
        F.col("a") % 5,
    )
    assert_same_rows(rows(actual_df), brute_force.components(edges).items())


def test_shortest_paths_across_tiles_with_ties_and_directed_links(any_spark):
    rng = random.Random(10)
    links = [
        (node, node + step, rng.randint(0, 2))
        for node in range(120)
        for step in (-7, -1, 1, 5)
        if rng.random() < 0.6
    ]
    sources = [(3, 9), (3, 4), (60, 2), (64, 1), (999, 5)]
    actual_df = shortest_paths(
        make_df(any_spark, [*links, (500, 3, 1)], "node long, target long, cost long"),
        make_df(any_spark, sources, "node long, source long"),
        [floor((F.col("node") + shift) / 20) for shift in (0, 7, 14)],
    )
    assert_same_rows(
        rows(actual_df),
        [
            (node, *cost_and_source)
            for node, cost_and_source in brute_force.dijkstra(links, sources).items()
        ],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_similar_sets_returns_all_pairs_meeting_jaccard_threshold(any_spark, threshold):
    rng = random.Random(11)
    base_sets = [set(rng.sample(range(40), rng.randint(3, 20))) for _ in range(6)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(40), rng.choice([0, 0, 1, 2, 4])))
        | {-1}
        for _ in range(90)
    ]
    sets_df = make_df(
        any_spark,
        [(owner, sorted(members)) for owner, members in enumerate(sets)],
        "owner int, members array<long>",
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    assert_same_rows(
        rows(find_similar_sets(sets_df, threshold)),
        [row for row in overlaps if row[2] >= threshold * row[3]],
    )


def capture_step_row_counts(monkeypatch, module, function_name):
    """Patch a function in a module and return a list that collects the row count of each DataFrame it returns."""
    row_counts = []
    original_fn = getattr(module, function_name)

    def call_and_count_rows(*args):
        result_df = original_fn(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(module, function_name, call_and_count_rows)
    return row_counts


def test_similar_sets_skips_pairs_within_same_party(spark, monkeypatch):
    join_row_counts = capture_step_row_counts(monkeypatch, similarity, "join_pairs")
    routes = [(("A", day), [1, 2]) for day in range(300)] + [(("B", 0), [1, 2])]
    sets_df = make_df(
        spark, routes, "owner struct<id: string, day: int>, members array<long>"
    )
    assert (
        find_similar_sets(sets_df, Fraction(4, 5), party="owner.id").count() == 300
        and max(join_row_counts) < 1000
    )


def test_shortest_paths_materializes_each_node_of_long_chain_about_once(
    spark, monkeypatch
):
    materialized_row_counts = capture_step_row_counts(
        monkeypatch, graphs, "materialize"
    )
    monkeypatch.setattr(graphs, "_MAX_LISTED_TILES", 0)
    monkeypatch.setattr(graphs, "_MAX_LAYERS", 3)
    links_df = make_df(
        spark,
        [(node, node + 1, 1) for node in range(500)],
        "node long, target long, cost long",
    )
    actual_df = shortest_paths(
        links_df,
        make_df(spark, [(0, 7)], "node long, source long"),
        [floor(F.col("node") / 100)],
    )
    assert_same_rows(rows(actual_df), [(node, node, 7) for node in range(501)])
    # Skip the first write (the links). Expect the source and five tiles of new nodes, plus one merge of the first four layers.
    assert sum(materialized_row_counts[1:]) == 501 + 301


def simplify_and_check(spark, lines, tolerance):
    """Simplify the lines, assert that dropped points are within tolerance, and return the retained indices per line."""
    points = [
        (key, index, *point)
        for key, line in lines.items()
        for index, point in enumerate(line)
    ]
    points_df = make_df(
        spark, points, "key string, index int, latitude double, longitude double"
    )
    retained_indices = {key: [] for key in lines}
    for key, index, *_ in sorted(
        rows(simplify_lines(points_df, ["key"], "index", tolerance))
    ):
        retained_indices[key].append(index)
    for key, line in lines.items():
        assert (retained_indices[key][0], retained_indices[key][-1]) == (
            0,
            len(line) - 1,
        )
        for a, b in pairwise(retained_indices[key]):
            assert all(
                brute_force.distance_to_segment(point, line[a], line[b]) <= tolerance
                for point in line[a:b]
            )
    return retained_indices


POLYLINES = {
    "lone": [(1.0, 1.0)],
    "parked": [(2.0, 2.0)] * 9,
    "there and back": [(0.0, abs(step) / 3) for step in range(-9, 5)],
    "circle": [
        (math.sin(step / 10) * 3, math.cos(step / 10) * 3) for step in range(64)
    ],
    "zigzag": [(float(step % 2), step / 9) for step in range(150)],
    "long and straight": [(step / 100, step / 50) for step in range(25_000)],
}


def test_simplify_lines_matches_douglas_peucker_point_count(spark):
    retained_indices = simplify_and_check(spark, POLYLINES, 0.05)
    assert {key: len(indices) for key, indices in retained_indices.items()} == {
        key: brute_force.douglas_peucker_size(line, 0.05)
        for key, line in POLYLINES.items()
    }


def test_simplify_lines_output_is_unchanged_when_lines_exceed_rows_per_task(spark):
    expected = simplify_and_check(spark, POLYLINES, 0.05)
    with override_conf(spark, {ROWS_PER_TASK: "16"}):
        assert simplify_and_check(spark, POLYLINES, 0.05) == expected
    assert len(expected["long and straight"]) == 2


def test_skeleton_thins_wide_area_to_centreline_across_tile_boundaries(spark):
    cells = [(row, col, 1) for row in range(-20, 21) for col in range(-70, 71)]
    links = rows(build_skeleton_links(make_df(spark, cells, WEIGHTED_CELLS_SCHEMA)))
    assert len(links) > 150 and {link[0] for link in links} == {0}


def test_skeleton_thins_thick_cross_to_one_junction_regardless_of_tile_boundaries(
    spark,
):
    cross_cells = {
        cell
        for along in range(-30, 31)
        for across in range(-2, 3)
        for cell in ((along, across), (across, along))
    }
    cross_cells -= {(20, across) for across in range(-2, 3)}
    skeletons = []
    for offset in (0, TILE_CELLS // 2):
        cells_df = make_df(
            spark,
            [(row + offset, col + offset, 1) for row, col in cross_cells],
            WEIGHTED_CELLS_SCHEMA,
        )
        links = rows(build_skeleton_links(cells_df).drop("weight"))
        skeletons.append(
            sorted(tuple(coordinate - offset for coordinate in link) for link in links)
        )
    assert skeletons[0] == skeletons[1]
    links = [(link[:2], link[2:]) for link in skeletons[0]]
    degrees = sorted(sum(a == cell for a, _ in links) for cell in {a for a, _ in links})
    assert len(set(brute_force.components(links).values())) == 1
    assert (degrees.count(1), degrees[-2:]) == (4, [2, 4])


def test_skeleton_retains_line_with_weight_split_across_two_cell_rows(spark):
    split_weight_cells = [(row, col, 1) for row in (0, 1) for col in range(20)]
    low_weight_cells = [(50, col, 1) for col in range(20)]
    links = rows(
        build_skeleton_links(
            make_df(
                spark, split_weight_cells + low_weight_cells, WEIGHTED_CELLS_SCHEMA
            ),
            min_weight=2,
        )
    )
    assert {link[0] for link in links} <= {0, 1} and {link[1] for link in links} >= set(
        range(3, 17)
    )
    assert max(weight for *_, weight in links) == 6
