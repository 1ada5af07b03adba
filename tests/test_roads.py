"""Test on synthetic tracks that the road network is independent of partitioning and shuffles and writes few rows."""

import random
from collections import Counter
from contextlib import contextmanager
from functools import cache

from pyspark.sql import functions as F

from pingtrail.functions.geo import cell_id, cell_id_offset
from pingtrail.models import roads
from pingtrail.models.roads import RoadNetwork
from pingtrail.operators.snapping import link_midpoint, with_nearby_links
from pingtrail.settings import override_conf
from pingtrail.sources.scratch import materialize
from tests import brute_force
from tests.builders import make_df, history, make_ping
from tests.comparison import assert_same_rows, rows


@contextmanager
def capture_stage_row_counts(spark):
    """Yield a list that is filled on exit with (shuffle write rows, output rows) for each Spark stage in the block."""
    context = spark.sparkContext._jsc.sc()
    stage_counts = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stage_counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            stage_counts.append((stage.shuffleWriteRecords(), stage.outputRecords()))


def make_highway_pings():
    """Return sparse pings for three long intersecting roads that span many tiles, with three trips per road."""
    rng = random.Random(5)
    routes = [
        ((-0.4, 0.0), (0.4, 0.0)),
        ((0.0, -0.4), (0.0, 0.4)),
        ((-0.3, -0.1), (0.2, 0.4)),
    ]
    return [
        make_ping(
            f"T{truck_no}",
            300 * step,
            *(a + (b - a) * step / 16 + rng.uniform(0, 2e-5) for a, b in zip(*route)),
        )
        for truck_no, route in enumerate(routes * 3)
        for step in range(17)
    ]


def test_rasterize_shuffles_segments_instead_of_cells(spark):
    with capture_stage_row_counts(spark) as stage_counts:
        cells = roads._rasterize(
            roads._build_raster_segments(history(spark, make_highway_pings())),
            n_tasks=4,
            margin=0,
        ).collect()
    assert len({(cell.cell_row, cell.cell_col) for cell in cells}) == len(cells) > 4000
    assert sum(shuffled_rows for shuffled_rows, _ in stage_counts) < len(cells) / 4


def test_rasterize_output_is_unchanged_for_skewed_tiles(spark, monkeypatch):
    def rasterize_highways():
        return rows(
            roads._rasterize(
                roads._build_raster_segments(history(spark, make_highway_pings())),
                n_tasks=4,
                margin=5,
            )
        )

    expected = rasterize_highways()
    monkeypatch.setattr(roads, "PINGS_PER_TASK", 16)
    assert_same_rows(rasterize_highways(), expected)


def test_links_are_written_once_and_connected_across_tiles_without_shuffle(spark):
    with capture_stage_row_counts(spark) as stage_counts:
        network = RoadNetwork.infer(history(spark, make_highway_pings()))
        inferred_roads = network.roads().collect()
    links = rows(network.links.select("a_node", "b_node"))
    nodes = network.nodes.collect()
    assert sum(map(sum, stage_counts)) < 1.5 * len(links)

    is_junction = {node.node: node.is_junction for node in nodes}
    degrees = Counter(node for link in links for node in link)
    assert len(nodes) == len(degrees) and is_junction == {
        node: degree >= 3 for node, degree in degrees.items()
    }
    component_by_node = brute_force.components(
        [(a, b) for a, b in links if is_junction[a] == is_junction[b]]
    )
    assert all(
        node.component == component_by_node.get(node.node, node.node) for node in nodes
    )
    assert {road.road_id for road in inferred_roads} == {
        node.component for node in nodes if not node.is_junction
    }


def test_nearby_links_returns_adjacent_links_or_three_nearest_at_any_distance(spark):
    rng = random.Random(7)
    network = RoadNetwork.infer(history(spark, make_highway_pings()))
    cells = [
        (rng.randint(-spread, spread), rng.randint(-spread, spread))
        for spread in (3, 100, 3000) * 25
    ]
    cells += [(0, 300)] * 2000 + [(180_000, 0), (0, 359_999), (-100_000, -360_000)]
    points_df = make_df(
        spark,
        [(point_id, *cell) for point_id, cell in enumerate(cells)],
        "n long, row int, col int",
    )
    points_df = points_df.withColumn("cell", cell_id(F.col("row"), F.col("col")))
    lengths_df = materialize(network.roads().select("road_id", "length_km"))
    actual_df = with_nearby_links(
        points_df,
        network.links,
        lengths_df,
        roads.CELLS_PER_DEGREE,
        ["n"],
        rows_per_task=600,
    )

    links = rows(network.links.select("a_node", "b_node", "road_id", *link_midpoint()))
    length_by_road = dict(rows(lengths_df))

    @cache
    def find_candidate_links(row, col):
        neighbour_ids = {
            cell_id_offset(row + north, col + east) + 2**31
            for north in (-1, 0, 1)
            for east in (-1, 0, 1)
        }
        centre = (row + 0.5) / roads.CELLS_PER_DEGREE, (
            col + 0.5
        ) / roads.CELLS_PER_DEGREE
        adjacent_links = [
            link for link in links if neighbour_ids.intersection(link[:2])
        ]
        return (
            adjacent_links
            or sorted(links, key=lambda link: brute_force.km(centre, link[3:]))[:3]
        )

    expected = [
        (point_id, lat, lon, length_by_road[road_id])
        for point_id, cell in enumerate(cells)
        for *_, road_id, lat, lon in find_candidate_links(*cell)
    ]
    assert sorted(rows(actual_df.select("n", *link_midpoint(), "length_km"))) == sorted(
        expected
    )


def test_snapping_shuffles_and_writes_few_rows_per_link(spark):
    pings_df = history(
        spark,
        [
            *make_highway_pings(),
            make_ping("stray", 0, 0.05, -0.05),
            make_ping("lost", 0, 50.0, 50.0),
        ],
    )
    network = RoadNetwork.infer(pings_df)
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_stage_row_counts(spark) as stage_counts:
        snapped_rows = network.snap(pings_df).collect()
    assert len(snapped_rows) == pings_df.count() and all(
        row.road_id is not None for row in snapped_rows
    )
    assert sum(map(sum, stage_counts)) < 5 * network.links.count()
