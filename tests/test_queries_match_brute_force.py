"""Check approximate queries and those with no SQL equivalent against brute-force results and error bounds."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import chain, pairwise, product
from statistics import fmean

import pytest

from pingtrail.plans import (
    administration,
    fleet,
    learning,
    monitoring,
    places,
    sites,
    tracks,
)
from pingtrail.plans.common_sql import (
    LANDED_PINGS,
    LEGS,
    PINGS,
    PINGS_IN_FENCES,
    RAW_PINGS,
    STOPS,
)
from pingtrail.settings import override_conf
from tests import brute_force
from tests.builders import STRESS_CONF
from tests.builders import Ping
from tests.comparison import assert_same_rows, collect_records, rows, run_sql

STAGES = ("ingestion", "cleaning", "positions")


@pytest.fixture(params=["sample", "odd"])
def case(request):
    """Return a session and dataset: default settings with the sample fleet, or stress settings with edge cases."""
    fixture_names = (
        ("spark", "sample_data")
        if request.param == "sample"
        else ("strained", "odd_data")
    )
    return tuple(map(request.getfixturevalue, fixture_names))


def select(case, sql):
    return run_sql(case[1], sql)[1]


def get_all_pings(case):
    return [
        Ping(*row) for row in select(case, f"WITH {PINGS} FROM pings ORDER BY event_ts")
    ]


def get_stop_locations(case):
    stops = select(
        case,
        f"WITH {STOPS} SELECT start_ts, truck_id, start_latitude, start_longitude FROM stops",
    )
    return {stop[:2]: stop[2:] for stop in stops}


def get_grid_cell(latitude, longitude, cells_per_degree=100):
    return math.floor(latitude * cells_per_degree), math.floor(
        longitude * cells_per_degree
    )


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def test_stop_hotspots(case):
    clusters = brute_force.dbscan(get_stop_locations(case), 0.1, 5)
    expected = [
        (truck_id, start_ts, is_core, *(cluster_id or (None, None)))
        for (start_ts, truck_id), (is_core, cluster_id) in clusters.items()
    ]
    assert any(is_core for is_core, _ in clusters.values())
    assert_same_rows(rows(places.stop_hotspots(*case)), expected)


def test_unfenced_stop_places(case):
    sql = f"""WITH {PINGS}, {PINGS_IN_FENCES}
        SELECT event_ts, truck_id FROM inside JOIN geofences USING (fence_id) WHERE kind IS DISTINCT FROM 'zone'"""
    geofenced_keys = set(select(case, sql))
    stops = {
        stop: location
        for stop, location in get_stop_locations(case).items()
        if stop not in geofenced_keys
    }
    cluster_by_stop = {
        stop: cluster_id
        for stop, (_, cluster_id) in brute_force.dbscan(stops, 0.1, 5).items()
        if cluster_id
    }
    expected = {}
    for members in group_by_key(cluster_by_stop, cluster_by_stop.get).values():
        start_times, truck_ids = zip(*members)
        expected[
            len(members), len(set(truck_ids)), min(start_times), max(start_times)
        ] = mean(map(stops.get, members))
    result = rows(sites.unfenced_stop_places(*case))
    assert expected
    assert_same_rows([place[2:] for place in result], expected)
    assert all(
        brute_force.km(place[:2], expected[place[2:]]) < 0.001 for place in result
    )


def test_health_report_matches_daily_row_and_byte_counts(case):
    sql = f"""WITH {LANDED_PINGS}
        SELECT row_number() OVER (ORDER BY wave), count(*) FILTER (trim(raw_line, ' ' || chr(9)) <> ''),
               sum(strlen(raw_line) + 1)
        FROM lines GROUP BY wave"""
    expected_by_run = {run_no: counts for run_no, *counts in select(case, sql)}
    runs_by_stage = group_by_key(
        collect_records(monitoring.job_health_report(*case)), lambda run: run["stage"]
    )
    assert {stage: len(runs) for stage, runs in runs_by_stage.items()} == dict.fromkeys(
        STAGES, len(expected_by_run)
    )
    for run in chain(*runs_by_stage.values()):
        assert run["status"] in (("ok", "slow") if run["n_rows"] else ("idle",))
    for run in runs_by_stage["ingestion"]:
        assert [run["n_rows"], run["waiting_bytes"]] == expected_by_run[run["run_no"]]


def test_service_areas(case):
    pings_by_cell = group_by_key(
        get_all_pings(case), lambda ping: get_grid_cell(ping.latitude, ping.longitude)
    )
    busy_cells = {
        cell
        for cell, pings in pings_by_cell.items()
        if len({ping.truck_id for ping in pings}) >= 3
    }
    neighbour_edges = (
        ((row, col), (row + row_offset, col + col_offset))
        for row, col in busy_cells
        for row_offset, col_offset in product((-1, 0, 1), repeat=2)
    )
    area_by_cell = brute_force.components(
        edge for edge in neighbour_edges if edge[1] in busy_cells
    )
    expected = []
    for area, cells in group_by_key(busy_cells, area_by_cell.get).items():
        truck_ids = [ping.truck_id for cell in cells for ping in pings_by_cell[cell]]
        expected.append((*area, len(cells), len(truck_ids), len(set(truck_ids))))
    assert_same_rows(rows(places.service_areas(*case)), expected)


def test_depot_drive_times(case):
    legs_sql = f"""WITH {LEGS}
        SELECT start_latitude, start_longitude, end_latitude, end_longitude, duration_seconds FROM legs WHERE moving"""
    depots_sql = """SELECT latitude, longitude, fence_id FROM geofences
        WHERE kind = 'depot' AND abs(latitude) <= 90 AND abs(longitude) <= 180"""
    legs = select(case, legs_sql)
    depots = select(case, depots_sql)
    shortest_times = brute_force.dijkstra(
        [
            (get_grid_cell(*leg[:2]), get_grid_cell(*leg[2:4]), math.ceil(leg[4]))
            for leg in legs
        ],
        [(get_grid_cell(*depot[:2]), depot[2]) for depot in depots],
    )
    assert len(shortest_times) > 10 * len(depots)
    assert_same_rows(
        rows(places.depot_drive_times(*case)),
        [(*key, *value) for key, value in shortest_times.items()],
    )


def check_simplified_tracks(case):
    """Check each track's endpoints and shape, and return the retained and Douglas-Peucker reference ping counts."""
    result = rows(tracks.simplify_tracks(*case))
    retained = set(result)
    pings = get_all_pings(case)
    n_reference = 0
    assert len(retained) == len(result) and retained <= {ping[:4] for ping in pings}
    for track in group_by_key(
        pings, lambda ping: (ping.truck_id, ping.event_ts.date())
    ).values():
        polyline = [ping[1:3] for ping in track]
        retained_indexes = [
            index for index, ping in enumerate(track) if ping[:4] in retained
        ]
        assert (retained_indexes[0], retained_indexes[-1]) == (0, len(track) - 1)
        for start, end in pairwise(retained_indexes):
            assert all(
                brute_force.distance_to_segment(point, polyline[start], polyline[end])
                <= 0.0005 + 1e-12
                for point in polyline[start:end]
            )
        n_reference += brute_force.douglas_peucker_size(polyline, 0.0005)
    return len(retained), n_reference


def test_simplified_tracks_are_as_compact_as_douglas_peucker(spark, sample_data):
    n_retained, n_reference = check_simplified_tracks((spark, sample_data))
    assert n_retained <= 1.01 * n_reference


def test_simplified_tracks_are_unchanged_when_days_exceed_task_size(spark, odd_data):
    expected = rows(tracks.simplify_tracks(spark, odd_data))
    with override_conf(spark, STRESS_CONF):
        assert_same_rows(rows(tracks.simplify_tracks(spark, odd_data)), expected)
    n_retained, n_reference = check_simplified_tracks((spark, odd_data))
    assert n_retained <= 1.01 * n_reference


def test_active_trucks_are_estimated_within_five_percent(case):
    pings_by_cell_day = group_by_key(
        get_all_pings(case),
        lambda ping: (
            *get_grid_cell(ping.latitude, ping.longitude, 1),
            ping.event_ts.date(),
        ),
    )
    result = rows(fleet.approx_active_trucks(*case))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(pings)) for key, pings in pings_by_cell_day.items()],
    )
    for row, col, date, _, *estimates in result:
        for window_days, estimate in zip((1, 7), estimates):
            window = [
                pings
                for key, pings in pings_by_cell_day.items()
                if key[:2] == (row, col) and 0 <= (date - key[2]).days < window_days
            ]
            assert estimate == pytest.approx(
                len({ping.truck_id for pings in window for ping in pings}), rel=0.05
            )


def test_speed_percentile_rank_error_is_within_half_a_percent(case):
    sql = f"""WITH {LEGS} SELECT region, hour(start_ts), list(speed_kph ORDER BY speed_kph)
              FROM legs LEFT JOIN truck_details USING (truck_id) WHERE moving GROUP BY ALL"""
    speeds = {(region, hour): kph for region, hour, kph in select(case, sql)}
    result = rows(fleet.approx_speed_percentiles(*case))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(kph)) for key, kph in speeds.items()]
    )
    for region, hour, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_bounds = (
                math.floor((quantile - 0.005) * n),
                math.ceil((quantile + 0.005) * n) + 1,
            )
            low, high = (
                speeds[region, hour][min(max(rank, 1), n) - 1] for rank in rank_bounds
            )
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_finds_all_heavy_hitters_and_excludes_low_volume_trucks(case):
    ping_counts = Counter(
        select(
            case,
            f"WITH {RAW_PINGS} SELECT CAST(ingestion_ts AS DATE), truck_id FROM raw WHERE truck_id IS NOT NULL",
        )
    )
    daily_totals = Counter(date for date, _ in ping_counts.elements())
    reported = {row[:2]: row[2:] for row in rows(fleet.approx_chatty_trucks(*case))}
    assert {
        key for key, n in ping_counts.items() if n >= 0.01 * daily_totals[key[0]]
    } <= set(reported)
    for key, (total, estimate) in reported.items():
        assert (
            total == daily_totals[key[0]]
            and ping_counts[key] >= 0.008 * total
            and abs(estimate - ping_counts[key]) <= 0.002 * total
        )


def test_samples_ten_percent_of_trucks_per_region_with_all_their_pings(case):
    trucks = collect_records(administration.sample_test_fleet(*case))
    expected_counts = select(
        case,
        "SELECT truck_id, region, count(*) FROM silver_pings LEFT JOIN truck_details USING (truck_id) GROUP BY ALL",
    )
    assert_same_rows(
        [(truck["truck_id"], truck["region"], truck["n_pings"]) for truck in trucks],
        expected_counts,
    )
    assert all(
        truck["n_copied"] == truck["n_pings"] * truck["chosen"] for truck in trucks
    )
    for region_trucks in group_by_key(trucks, lambda truck: truck["region"]).values():
        n_sampled = sum(truck["chosen"] for truck in region_trucks)
        assert n_sampled >= 1 and abs(n_sampled - len(region_trucks) / 10) <= 1


def test_geojson_export_preserves_exact_coordinates_of_every_ping(case):
    pings_by_truck_hour = group_by_key(
        get_all_pings(case),
        lambda ping: (
            ping.truck_id,
            ping.event_ts.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for row in collect_records(administration.export_hourly_tracks(*case)):
        feature = json.loads(row["feature"])
        hour_start = datetime.strptime(
            feature["properties"]["hour_start"], "%Y-%m-%dT%H:%M:%SZ"
        )
        coordinates = [
            [ping.longitude, ping.latitude]
            for ping in pings_by_truck_hour.pop(
                (feature["properties"]["truck_id"], hour_start)
            )
        ]
        geometry = (
            {"type": "LineString", "coordinates": coordinates}
            if len(coordinates) > 1
            else {"type": "Point", "coordinates": coordinates[0]}
        )
        assert (feature["type"], feature["geometry"]) == ("Feature", geometry)
    assert not pings_by_truck_hour


def sum_squared_errors(points, centroid):
    return sum(math.dist(point, centroid) ** 2 for point in points)


def mean(points):
    return [fmean(axis) for axis in zip(*points)]


def test_staging_yards_converge_and_beat_longitude_quantile_baseline(case):
    points = sorted(get_stop_locations(case).values(), key=lambda point: point[::-1])
    yards = sorted(rows(learning.place_staging_yards(*case)))
    assert [
        yard[0] for yard in sorted(yards, key=lambda yard: (yard[2], yard[1]))
    ] == list(range(1, 9))
    points_by_yard = group_by_key(
        points, lambda point: min(yards, key=lambda yard: math.dist(point, yard[1:3]))
    )
    for yard in yards:
        assert yard[3:] == (
            len(points_by_yard[yard]),
            pytest.approx(sum_squared_errors(points_by_yard[yard], yard[1:3])),
        )
        assert math.dist(yard[1:3], mean(points_by_yard[yard])) <= 0.05
    baseline_clusters = [
        points[len(points) * index // 8 : len(points) * (index + 1) // 8]
        for index in range(8)
    ]
    assert sum(yard[4] for yard in yards) <= sum(
        sum_squared_errors(cluster, mean(cluster)) for cluster in baseline_clusters
    )
