"""Test reports on small synthetic fleets against hand-calculated results."""

from pingtrail import schemas
from pingtrail.analytics.places import find_dead_zones
from pingtrail.analytics.sites import (
    compute_dwell_times,
    compute_peak_occupancy,
    detect_tours,
    compute_zone_distances,
)
from pingtrail.analytics.tracks import detect_break_violations
from tests.builders import DAY, HOUR, at, make_df, history, make_ping
from tests.comparison import assert_same_rows, rows

KM_PER_DEGREE = 111.19492664455873
YARD_GEOFENCE = (
    1,
    "Yard",
    "depot",
    40.0,
    -90.0,
    [(39.99, -90.01), (39.99, -89.99), (40.01, -89.99), (40.01, -90.01)],
)


def run_yard_report(spark, report_fn, pings):
    return rows(
        report_fn(
            history(spark, pings), make_df(spark, [YARD_GEOFENCE], schemas.GEOFENCES)
        )
    )


def test_peak_occupancy_includes_short_visits_and_counts_only_concurrent_trucks(
    any_spark,
):
    ping_seconds_by_truck = {
        "short": [10, 20],
        "later": [100, 200],
        "overnight": [2 * DAY - 60, 2 * DAY + 60],
        "leaving": [2 * DAY - 120, 2 * DAY - 60],
    }
    pings = [
        make_ping(truck_id, second)
        for truck_id, seconds in ping_seconds_by_truck.items()
        for second in seconds
    ]
    expected = [(1, at(10)), (2, at(2 * DAY - 60)), (1, at(2 * DAY))]
    assert_same_rows(
        run_yard_report(
            any_spark, compute_peak_occupancy, [*pings, make_ping("short", 30, 41.0)]
        ),
        [
            (1, peak_time.date(), n_trucks, peak_time)
            for n_trucks, peak_time in expected
        ],
    )


def test_detects_tour_between_two_depot_visits(spark):
    pings = [
        make_ping("A", 600 * step, latitude)
        for step, latitude in enumerate([40, 40, 40.1, 40, 40, 40])
    ]
    assert_same_rows(
        run_yard_report(spark, detect_tours, pings),
        [("A", at(600), 1, 0.2 * KM_PER_DEGREE, 1200.0, at(1800), 1)],
    )
    assert run_yard_report(spark, compute_dwell_times, pings) == [
        (1, "Yard", "depot", 2, 1, 900.0, 1200.0)
    ]


def test_ping_gap_counts_as_break_only_if_truck_stopped(spark):
    minutes = [*range(0, 205, 5), *range(235, 425, 5)]
    pings = [
        make_ping(
            truck_id,
            60 * minute,
            1.5 * (minute - break_minutes * (minute > 200)) / KM_PER_DEGREE,
        )
        for truck_id, break_minutes in (("drove on", 0), ("rested", 32))
        for minute in minutes
    ]
    assert_same_rows(
        rows(detect_break_violations(history(spark, pings))),
        [("drove on", at(0), at(7 * HOUR), 7.0, 630.0)],
    )


def test_dead_zones_report_position_jumps_separately_from_driven_distance(spark):
    pings = [
        make_ping("A", 0, 40.0),
        make_ping("A", HOUR, 41.0),
        make_ping("B", 0, 40.0),
        make_ping("B", DAY, 60.0),
    ]
    expected = (
        400,
        -900,
        2,
        2,
        float(HOUR + DAY),
        KM_PER_DEGREE,
        1,
        20 * KM_PER_DEGREE,
    )
    assert_same_rows(rows(find_dead_zones(history(spark, pings))), [expected])


def test_legs_are_clipped_at_zone_boundaries(any_spark):
    def make_zone(fence_id, *vertices):
        return (
            fence_id,
            "Made-up zone",
            "zone",
            None,
            None,
            [(north / 64, east / 64) for north, east in vertices],
        )

    u_shaped_zone = make_zone(
        1, (0, 0), (0, 6), (6, 6), (6, 4), (2, 4), (2, 2), (6, 2), (6, 0)
    )
    fences_df = make_df(
        any_spark,
        [u_shaped_zone, make_zone(2, (0, 0), (0, 6), (3, 0)), (3, *YARD_GEOFENCE[1:])],
        schemas.GEOFENCES,
    )
    legs = {
        "through both arms": [(4, -1), (4, 7)],
        "along the border": [(0, 9), (0, -3)],
        "along the slant": [(4, -2), (-1, 8)],
        "touching a corner": [(-1, 1), (1, -1)],
        "wholly inside": [(5, 1), (3, 1)],
    }
    pings = [
        make_ping(name, 600 * i, y / 64, x / 64)
        for name, endpoints in legs.items()
        for i, (y, x) in enumerate(endpoints)
    ]
    actual_df = compute_zone_distances(history(any_spark, pings), fences_df).select(
        "truck_id", "fence_id", "moving_seconds"
    )
    legs_in_both_zones = [("along the border", 300.0), ("along the slant", 360.0)]
    expected = [
        (name, fence_id, seconds)
        for name, seconds in legs_in_both_zones
        for fence_id in (1, 2)
    ]
    assert_same_rows(
        rows(actual_df),
        [*expected, ("through both arms", 1, 300.0), ("wholly inside", 1, 600.0)],
    )
