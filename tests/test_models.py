"""Tests for model accuracy on holdout data, data leakage, and behaviour with little training data."""

import math
import random
from collections import Counter
from datetime import UTC
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pingtrail import schemas
from pingtrail.analytics.tracks import detect_stops, flag_stops_known_before
from pingtrail.models.anomalies import score_daily_anomalies
from pingtrail.models.home_depot import predict_depots
from pingtrail.models.next_stop import backtest_next_stops
from pingtrail.models.ping_volume import backtest_volume
from pingtrail.models.roads import RoadNetwork
from pingtrail.models.staging_yards import place_yards
from pingtrail.models.trip_duration import backtest_durations
from pingtrail.plans import learning
from pingtrail.plans.common_sql import PINGS, STOPS, TRIPS
from pingtrail.sources.datasets import Dataset
from tests import brute_force
from tests.builders import DAY, HOUR, at, make_df, history, make_ping, make_truck
from tests.comparison import assert_same_rows, collect_records, rows, run_sql

CUTOFF_SQL = "(SELECT max(ingestion_ts) - INTERVAL 48 HOUR FROM pings)"


def make_route_pings(truck_id, start, origin, destination, minutes):
    """Return one ping per minute along a straight line from origin to destination."""
    return [
        make_ping(
            truck_id,
            start + minute * 60,
            *(a + (b - a) * minute / minutes for a, b in zip(origin, destination)),
        )
        for minute in range(minutes + 1)
    ]


def test_trip_duration_model_beats_median_baseline(spark, sample_data):
    _, holdout_trips = run_sql(
        sample_data,
        f"WITH {TRIPS} SELECT truck_id, start_ts, seconds FROM trips WHERE start_ts >= {CUTOFF_SQL}",
    )
    _, [(median_seconds,)] = run_sql(
        sample_data,
        f"WITH {TRIPS} SELECT median(seconds) FROM trips WHERE end_ts < {CUTOFF_SQL}",
    )
    result = rows(learning.predict_trip_duration(spark, sample_data))
    assert_same_rows([row[:3] for row in result], holdout_trips)
    baseline_error = fmean(abs(actual - median_seconds) for *_, actual, _ in result)
    assert (
        fmean(abs(actual - predicted) for *_, actual, predicted in result)
        <= 0.6 * baseline_error
    )


def test_trip_duration_prediction_has_no_target_leakage(spark):
    training_pings = [
        row
        for day in range(3)
        for row in make_route_pings("A", day * DAY, (40, -90), (40.2, -90), 20)
    ]
    predictions = []
    for minutes in (15, 60):
        holdout_pings = make_route_pings(
            "new", 9 * DAY, (40, -90), (40.2, -90), minutes
        )
        ((_, _, actual, predicted),) = rows(
            backtest_durations(history(spark, training_pings + holdout_pings))
        )
        assert actual == minutes * 60
        predictions.append(predicted)
    assert predictions[0] == predictions[1] == pytest.approx(1200, rel=0.05)


def test_predicts_durations_without_training_data(spark):
    ((*_, predicted),) = rows(
        backtest_durations(
            history(spark, make_route_pings("A", 0, (40, -90), (40.2, -90), 20))
        )
    )
    assert 0 < predicted < math.inf


def test_next_stop_predictions_meet_minimum_accuracy(spark, sample_data):
    sql = f"""WITH {STOPS}
        SELECT truck_id, start_ts, CAST(floor(lead(start_latitude) OVER halts * 100) AS INTEGER) AS next_row,
               CAST(floor(lead(start_longitude) OVER halts * 100) AS INTEGER)
        FROM stops WINDOW halts AS (PARTITION BY truck_id ORDER BY start_ts)
        QUALIFY next_row IS NOT NULL AND start_ts >= {CUTOFF_SQL}"""
    result = rows(learning.predict_next_stop(spark, sample_data))
    assert_same_rows([row[:4] for row in result], run_sql(sample_data, sql)[1])
    assert fmean(row[2:4] == row[4:] for row in result) >= 0.25


def test_next_stop_model_does_not_train_on_holdout_data(any_spark):
    def make_stop_pings(truck_id, day, *latitudes):
        return [
            row
            for hour, latitude in enumerate(latitudes)
            for row in make_route_pings(
                truck_id, day * DAY + hour * HOUR, (latitude, 5), (latitude, 5), 6
            )
        ]

    pings = [
        *make_stop_pings("A", 0, 1, 2, 1, 2),
        *make_stop_pings("A", 9, 1, 3, 1, 3, 1, 3),
        *make_stop_pings("new", 9, 1, 7, 8),
    ]
    predictions = {
        (row["truck_id"], row["start_ts"].hour): row["predicted_row"]
        for row in collect_records(backtest_next_stops(history(any_spark, pings)))
    }
    assert [predictions["A", hour] for hour in (0, 2, 4)] == [200, 200, 200]
    assert (predictions["new", 0], predictions["new", 1]) == (200, 700)


@pytest.mark.parametrize("seconds", [0, 300, 301, 9000])
def test_stop_is_known_iff_detectable_before_cutoff(spark, seconds):
    pings_df = history(spark, make_route_pings("A", 0, (40, -90), (40, -90), 20))
    cutoff = lit(at(seconds).replace(tzinfo=UTC))
    known_stops_df = flag_stops_known_before(pings_df, cutoff).filter("known")
    assert (
        known_stops_df.count()
        == detect_stops(pings_df.filter(col("event_ts") < cutoff)).count()
        == (seconds > 300)
    )


def test_predicted_home_depots_mostly_match_roster(spark, sample_data):
    result = rows(learning.infer_home_depot(spark, sample_data))
    _, labels = run_sql(
        sample_data,
        "SELECT DISTINCT truck_id, home_depot FROM silver_pings LEFT JOIN truck_details USING (truck_id)",
    )
    assert_same_rows([row[:2] for row in result], labels)
    assert all(predicted is not None for *_, predicted in result)
    assert (
        fmean(label == predicted for _, label, predicted in result if label is not None)
        >= 0.85
    )


@pytest.mark.parametrize(
    ("depots", "expected"),
    [
        (
            {"A": "North", "B": "North", "C": "Wrong"},
            {"C": "North", "D": "North", "far": "North"},
        ),
        ({"A": "North", "B": "north"}, {"A": "north", "B": "North"}),
        (
            {"far": "Remote", "A": None, "never pings": "Idle"},
            {"far": None, "A": "Remote"},
        ),
        ({}, {"A": None}),
    ],
)
def test_depot_prediction_has_no_target_leakage(spark, depots, expected):
    pings_df = history(
        spark,
        [
            *(make_ping(truck_id, 0) for truck_id in "ABCD"),
            make_ping("far", 0, -30.0, 120.0),
        ],
    )
    roster_df = make_df(
        spark,
        [make_truck(truck_id, depot=depot) for truck_id, depot in depots.items()],
        schemas.ROSTER,
    )
    predictions = {
        truck_id: predicted
        for truck_id, _, predicted in rows(predict_depots(pings_df, roster_df))
    }
    assert len(predictions) == 5 and expected.items() <= predictions.items()


def test_volume_forecast_beats_regional_mean_baseline(spark, sample_data):
    sql = f"""WITH {PINGS}
        SELECT region, date_trunc('hour', ingestion_ts) FROM pings LEFT JOIN truck_details USING (truck_id)"""
    hourly_counts = Counter(run_sql(sample_data, sql)[1])
    result = rows(learning.forecast_ping_volume(spark, sample_data))
    regions = {region for region, _ in hourly_counts}
    holdout_start = min(hour for _, hour, _, _ in result)
    assert len({row[:2] for row in result}) == len(result) == 24 * len(regions)
    assert all(
        actual == hourly_counts[region, hour] for region, hour, actual, _ in result
    )
    n_hours = (
        holdout_start - min(hour for _, hour in hourly_counts)
    ).total_seconds() / HOUR
    training_counts = Counter(
        region for region, hour in hourly_counts.elements() if hour < holdout_start
    )
    baseline_error = sum(
        abs(actual - training_counts[region] / n_hours)
        for region, _, actual, _ in result
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in result)
        <= 0.6 * baseline_error
    )


def test_volume_forecast_does_not_train_on_last_day(spark):
    pings_df = history(
        spark,
        [
            make_ping("A", 3 * DAY),
            make_ping("A", 4 * DAY),
            *(
                make_ping(truck_id, 5 * DAY + second)
                for truck_id in "AB"
                for second in range(50)
            ),
        ],
    )
    result = rows(
        backtest_volume(pings_df, make_df(spark, [make_truck("A")], schemas.ROSTER))
    )
    assert len(result) == 48
    assert_same_rows(
        [row for row in result if any(row[2:])],
        [("Lakes", at(5 * DAY), 50, 1.0), (None, at(5 * DAY), 50, 0.0)],
    )


@pytest.mark.parametrize("n_spots", [0, 1, 3, 8, 9])
def test_yard_count_is_capped_by_distinct_points(spark, n_spots):
    points = [
        (1.0, float(longitude))
        for longitude in range(n_spots)
        for _ in range(1 if longitude else 500)
    ]
    yards = collect_records(place_yards(make_df(spark, points, schemas.POINT), 8))
    assert sorted(yard["yard_no"] for yard in yards) == list(
        range(1, min(n_spots, 8) + 1)
    )
    assert sum(yard["n_points"] for yard in yards) == len(points)


def test_injected_anomalies_rank_highest_with_correct_reason(any_spark):
    rng, home = random.Random(2), (40.0, -90.0)
    normal_profile = {"hour": 8, "origin": home, "laps": 1}
    anomalies = {
        ("A", 3): {"hour": 1, "laps": 4},
        ("B", 5): {"origin": (45.0, -100.0)},
        ("C", 0): {"laps": 12},
    }
    pings = [make_ping("seen once", 0)]
    for truck_id in "ABCDE":
        for day in range(8):
            profile = normal_profile | anomalies.get((truck_id, day), {})
            endpoints = [
                profile["origin"],
                (profile["origin"][0] + rng.uniform(0.25, 0.29), profile["origin"][1]),
            ]
            minutes = 12 if profile["laps"] > 4 else 50
            for lap in range(profile["laps"]):
                start = day * DAY + profile["hour"] * HOUR + lap * (minutes + 1) * 60
                pings += make_route_pings(
                    truck_id, start, endpoints[lap % 2], endpoints[1 - lap % 2], minutes
                )
    truck_days = collect_records(
        score_daily_anomalies(
            history(any_spark, pings),
            make_df(any_spark, map(make_truck, "ABC"), schemas.ROSTER),
        )
    )
    assert (
        len(truck_days) == 41
        and [day["flagged"] for day in truck_days] == [True] * 3 + [False] * 38
    )
    assert {
        (day["truck_id"], day["event_date"], day["reason"]) for day in truck_days[:3]
    } == {
        ("A", at(3 * DAY).date(), "odd_hours"),
        ("B", at(5 * DAY).date(), "far_from_home"),
        ("C", at(0).date(), "long_distance"),
    }


def test_anomaly_rate_is_low_for_sample_fleet(spark, sample_data):
    truck_days = collect_records(learning.anomalous_truck_days(spark, sample_data))
    _, expected = run_sql(
        sample_data,
        f"WITH {PINGS} SELECT DISTINCT truck_id, CAST(event_ts AS DATE) FROM pings",
    )
    assert_same_rows(
        [(day["truck_id"], day["event_date"]) for day in truck_days], expected
    )
    assert fmean(day["flagged"] for day in truck_days) < 0.05


def test_recovers_known_road_network_from_noisy_sparse_tracks(spark):
    rng, junction = random.Random(3), (40.0, -90.0)
    arm_endpoints = [(40.08, -90.0), (39.95, -89.93), (40.0, -90.1)]
    pings = [make_ping("stray", 0, 0.0, 0.0)]
    for trip in range(60):
        origin, destination = rng.sample(arm_endpoints, 2)
        for minute in range(12):
            signed_offset = (minute + rng.random() * 0.5) / 6 - 1
            endpoint = destination if signed_offset > 0 else origin
            position = (
                centre + (end - centre) * abs(signed_offset) + rng.gauss(0, 3e-5)
                for centre, end in zip(junction, endpoint)
            )
            pings.append(
                make_ping(f"T{trip % 7}", trip * HOUR + minute * 60, *position)
            )
    pings_df = history(spark, pings)
    network = RoadNetwork.infer(pings_df)

    (inferred_junction,) = collect_records(network.junctions())
    assert (
        inferred_junction["n_arms"] == 3
        and brute_force.km(
            (inferred_junction["latitude"], inferred_junction["longitude"]), junction
        )
        < 0.25
    )
    roads = collect_records(network.roads())
    assert {(road["from_junction_id"], road["to_junction_id"]) for road in roads} == {
        (inferred_junction["junction_id"], None)
    }
    assert sorted(road["length_km"] for road in roads) == pytest.approx(
        sorted(brute_force.km(junction, endpoint) for endpoint in arm_endpoints),
        rel=0.08,
    )

    snapped = collect_records(network.snap(pings_df))
    assert len(snapped) == len(pings) and all(
        row["road_id"] is not None for row in snapped
    )
    assert (
        median(row["distance_m"] for row in snapped) < 5
        and fmean(row["on_road"] for row in snapped) > 0.95
    )
    assert not next(row for row in snapped if row["truck_id"] == "stray")["on_road"]


def test_adjacent_streets_in_city_grid_are_not_merged(spark):
    trips = [
        (street, is_avenue) for street in range(21) for is_avenue in (False, True)
    ] * 3
    pings = [
        make_ping(f"T{trip_index}", 20 * step, 40 + north, -90 + east)
        for trip_index, (street, is_avenue) in enumerate(trips)
        for step in range(31)
        for north, east in [(0.003 * street, 0.002 * step)[:: -1 if is_avenue else 1]]
    ]
    pings_df = history(spark, pings)
    network = RoadNetwork.infer(pings_df)
    assert network.junctions().count() == pytest.approx(21 * 21 - 4, rel=0.03)
    assert network.links.filter("road_id IS NULL").isEmpty()
    assert (
        fmean(row["on_road"] for row in collect_records(network.snap(pings_df))) > 0.95
    )


def test_holdout_pings_snap_to_roads_inferred_from_earlier_days(spark, sample_data):
    pings_df = Dataset(spark, sample_data).pings
    is_holdout = (
        col("ingestion_ts")
        > pings_df.select(F.max("ingestion_ts") - expr("INTERVAL 2 DAYS")).scalar()
    )
    snapped = collect_records(
        RoadNetwork.infer(pings_df.filter(~is_holdout)).snap(
            pings_df.filter(is_holdout)
        )
    )
    assert (
        median(row["distance_m"] for row in snapped) < 10
        and fmean(row["on_road"] for row in snapped) > 0.6
    )


def test_roads_and_junctions_are_consistent_on_edge_case_data(spark, odd_data):
    roads = collect_records(learning.road_segments(spark, odd_data))
    arm_counts = Counter(
        road[column]
        for road in roads
        for column in ("from_junction_id", "to_junction_id")
    )
    junctions = collect_records(learning.road_junctions(spark, odd_data))
    assert junctions and all(
        junction["n_arms"] == arm_counts[junction["junction_id"]]
        for junction in junctions
    )
    snapped = rows(
        learning.infer_road_network(spark, odd_data).select(
            *schemas.GPS_FIX.names, "road_id"
        )
    )
    assert_same_rows(
        [row[:4] for row in snapped],
        rows(Dataset(spark, odd_data).pings.select(*schemas.GPS_FIX.names)),
    )
    assert {row[4] for row in snapped} <= {road["road_id"] for road in roads}
