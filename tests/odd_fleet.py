"""A small edge-case dataset. All rows, including the malformed lines, are synthetic."""

import math
import random
from collections.abc import Iterator
from datetime import timedelta
from itertools import product
from pathlib import Path

from tests.builders import (
    DAY,
    HOUR,
    Ping,
    at,
    make_ping,
    make_ping_line,
    make_truck,
    write_dataset,
)

TRUCK_IDS = ("A", "a", "A ", "", "A‑", "\U0001f69a", "Ａ", "unlisted")
GPS_ROLLOVER_SECONDS = 1024 * 7 * DAY
INVALID_TIMESTAMPS = (
    None,
    "",
    "no fix",
    "07/03/2024 10:00",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00",
    "2024",
    "12:30:00",
)
MALFORMED_LINES = (
    "",
    " \t",
    "404",
    "null",
    "plain text",
    '["A", 1, 2]',
    '{"truck_id": "A", "latitude":',
    "{'truck_id': 'A'}",
    '{"truck_id": "A"} trailing',
    '{"truck_id": "A"}{"truck_id": "a"}',
    "{}",
    '{"Truck_ID": "A", "lat": 1, "trailer": {"truck_id": "T", "latitude": 0.5}, "faults": [1, "x"], "": null}',
    '{"truck_id": 17, "latitude": true, "longitude": [1], "event_ts": {"at":1}}',
    '{"truck_id": "A", "latitude": "NaN", "longitude": "1d", "event_ts": "2024-03-09T00:00:00Z"}',
    '  {"truck_id":"\\u0041","latitude":"4e1","longitude":"-90.5","event_ts":"2024-03-09 00:00:00"}\t',
)


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write the edge-case dataset and return its path."""
    rng = random.Random(seed)
    pings = [*_generate_route_pings(rng), *_generate_edge_case_pings()]
    return write_dataset(
        folder,
        silver_pings=rng.sample(pings, len(pings)),
        bronze_pings=_build_raw_pings(rng, pings),
        landing_lines=_build_landed_lines(rng),
        gold_truck_positions=_build_positions(pings),
        truck_details=[
            make_truck("A"),
            make_truck("a", driver="", depot=None),
            make_truck("A ", region=None, depot="north"),
            make_truck("", driver=None, region="LAKES"),
            make_truck("busy", depot="South"),
            make_truck("never pings", depot="Idle"),
            ("Ａ", None, None, None, None, None, None),
        ],
        truck_updates=[
            (
                update_id,
                at(rng.randrange(-1, 5) * DAY),
                *make_truck(
                    rng.choice([*TRUCK_IDS[:5], None, "new"]),
                    rng.choice(["Ada", "Bo", None]),
                ),
            )
            for update_id in rng.sample(range(100), 40)
        ],
        geofences=_build_geofences(),
    )


def _generate_route_pings(rng: random.Random) -> Iterator[Ping]:
    """Yield idle, frozen-GPS, driving and speeding pings across midnight, with gaps at the threshold boundaries."""
    routes = [
        (truck_id, day, 9) for truck_id in TRUCK_IDS for day in rng.sample(range(4), 3)
    ] + [("busy", 1, 90)]
    for truck_id, day, n_segments in routes:
        seconds, latitude, longitude = day * DAY + 23 * HOUR, 40.0, -90.0
        for _ in range(n_segments):
            kph = rng.choice([0, 0.02, 0.02, 50, 70, 130])
            north, east = rng.choice([(1, 0), (0, 1), (-1, 0), (0, -1)])
            for _ in range(rng.randint(1, 6)):
                step = rng.choice(
                    [30, 60, 60]
                    if truck_id == "busy"
                    else [60, 60, 120, 150, 300, 900, 900.000001, 0.25]
                )
                seconds += step
                latitude, longitude = (
                    degrees + sign * kph * step / HOUR / 111
                    for degrees, sign in ((latitude, north), (longitude, east))
                )
                coords = (0.0, 0.0) if rng.random() < 0.02 else (latitude, longitude)
                ingestion_ts = at(
                    (seconds // HOUR + rng.choice([1] * 8 + [0, 30])) * HOUR
                )
                yield make_ping(truck_id, seconds, *coords)._replace(
                    ingestion_ts=ingestion_ts
                )


def _generate_edge_case_pings() -> Iterator[Ping]:
    yield make_ping("A", -GPS_ROLLOVER_SECONDS, delay=GPS_ROLLOVER_SECONDS + DAY)
    yield make_ping("a", GPS_ROLLOVER_SECONDS, delay=2 * DAY - GPS_ROLLOVER_SECONDS)
    yield make_ping(
        "only future", GPS_ROLLOVER_SECONDS, delay=DAY - GPS_ROLLOVER_SECONDS
    )
    for minute in range(-4, 4):
        yield make_ping(
            "epoch",
            -1709251200 + minute * 60,
            -0.0 if minute % 2 else 0.0,
            0.0,
            delay=1709251200 + DAY,
        )
    boundary_points = [
        (90.0, 180.0),
        (90.0, -37.0),
        (-90.0, -180.0),
        (10.0, 180.0),
        (10.0, -179.9995),
        (40.25, -90.0),
        (40.5, -89.5),
    ]
    for i, coords in enumerate(boundary_points):
        for minute in (0, 5, 10):
            yield make_ping(f"corner {i}", DAY + minute * 60, *coords)
    for day, minute in product(range(5), (0, 5)):
        yield make_ping("regular", day * DAY + minute * 60, -30 + day / 10_000, 20.0)
    # Five hours of driving, split in half by a rest that is just too short or just long enough to count as a break.
    for truck_id, rest_seconds in (("tired", 1800), ("rested", 1801)):
        for half, step in product(range(2), range(11)):
            yield make_ping(
                truck_id,
                half * (9000 + rest_seconds) + step * 900,
                30 + half + step / 10,
                -80.0,
            )
    for i, n_cells in enumerate((12, 12, 12, 15, 16)):
        for cell in range(n_cells):
            yield make_ping(
                f"convoy {i % 4}",
                (1 + i // 4) * DAY + cell * 240,
                40.001,
                -89.999 + cell / 20,
            )


def _build_raw_pings(rng: random.Random, stored_pings: list[Ping]) -> list[tuple]:
    rows = []
    for _ in range(500):
        if rng.random() < 0.2:
            truck_id, latitude, longitude, event_ts = rng.choice(stored_pings)[:4]
        else:
            truck_id = rng.choice(["A", "A", "A", "", "raw only", None])
            event_ts = at(6 * DAY + rng.randrange(40) * 0.5)
            latitude = rng.choice(
                [40.0] * 9
                + [41.0, 90.0, 0.0, -0.0, 90.000001, math.nan, -math.inf, None]
            )
            longitude = rng.choice([-90.0] * 12 + [-180.0, 180.5, math.nan, None])
        ts_variants = [
            event_ts.isoformat(" "),
            f"{event_ts.isoformat()}Z",
            f"{(event_ts + timedelta(hours=5.5)).isoformat()}+05:30",
        ]
        raw_ts = rng.choice(INVALID_TIMESTAMPS if rng.random() < 0.1 else ts_variants)
        rows.append(
            (
                truck_id,
                latitude,
                longitude,
                raw_ts,
                at(6 * DAY + rng.randrange(5) * 11 * HOUR),
                rng.choice("xyz"),
            )
        )
    # One valid ping, then pings with swapped coordinates: earlier, simultaneous, nearby, too far, and after a gap.
    swap_cases = [
        (60, 10.0, 120.0),
        (0, 120.0, 10.0),
        (60, 120.0, 10.0),
        (120, 120.01, 10.0),
        (180, 150.0, 10.0),
    ]
    for seconds, *coords in [*swap_cases, (961, 120.0, 10.0)]:
        rows.append(("swapped", *coords, at(seconds).isoformat(), at(6 * DAY), "x"))
    return [
        *rows,
        *[rows[0]] * 200,
        (None, None, None, None, at(9 * DAY), "nothing valid"),
    ]


def _build_landed_lines(rng: random.Random) -> list[tuple]:
    def make_random_line() -> str:
        extra_fields = rng.choice(
            [
                {},
                {"event_id": None},
                {
                    "event_id": f"e{rng.randrange(9)}",
                    "speed_kph": rng.choice([5, "6.5", "n/a"]),
                },
            ]
        )
        event_ts = at(6 * DAY + rng.randrange(15, 25)).isoformat()
        return make_ping_line(
            rng.choice([*TRUCK_IDS[:4], None]),
            event_ts,
            rng.choice([40, "41.5", 42.25, "n/a", None, 91]),
            **extra_fields,
        )

    shared_lines = [make_random_line() for _ in range(20)]
    files = {
        "1 first+%20.json": (0, [*shared_lines, *MALFORMED_LINES]),
        "2.json": (0.5, shared_lines),
        "3-blank.json": (3, ["", " "]),
        "4-again.json": (25, shared_lines),
        "5-reordered.json": (25, shared_lines[::-1]),
        "6-large.json": (49, [make_random_line() for _ in range(80)]),
        "7=again.json": (0.5, shared_lines),
    }
    return [
        (
            name,
            line_no * (1 + len(name) % 3),
            at(8 * DAY + hours * HOUR + line_no * 60),
            text,
        )
        for name, (hours, lines) in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _build_positions(pings: list[Ping]) -> list[tuple]:
    latest_by_truck = {
        row.truck_id: row for row in sorted(pings, key=lambda row: row.event_ts)
    }
    stale_details = make_truck(None, driver="Old")[1:]
    return [
        (*latest_by_truck["A"][:4], *stale_details),
        ("A ", 1.0, 1.0, latest_by_truck["A "].event_ts, *stale_details),
        ("", 2.0, 2.0, at(99 * DAY), *stale_details),
        ("busy", 3.0, 3.0, at(2 * DAY), *[None] * 6),
        ("gone", 4.0, 4.0, at(0), *stale_details),
        ("blank", 5.0, 5.0, at(0), *[None] * 6),
    ]


def _build_geofences() -> list[tuple]:
    square = [(39.75, -90.25), (39.75, -89.75), (40.25, -89.75), (40.25, -90.25)]
    star = [
        (40.01 + radius * math.sin(angle), -90.01 + radius * math.cos(angle))
        for vertex in range(120)
        for angle, radius in [(vertex * math.tau / 120, 0.6 if vertex % 6 < 3 else 0.1)]
    ]
    whole_world = [(-90.0, -180.0), (-90.0, 180.0), (90.0, 180.0), (90.0, -180.0)]
    polygons = [
        square,
        [*square[::-1], square[-1]],
        star,
        [(39.999, -90.001), (39.999, -89.999), (40.0015, -90.0)],
        [(40.5, -89.5), (41.0, -89.0), (41.0, -89.5)],
        [(39.5, -90.5), (40.5, -89.25), (39.5, -89.25), (40.5, -90.5)],
        [(0.0, -180.0), (0.0, 180.0), *whole_world[2:]],
        [(-1.0, -500.0), (-1.0, 500.0), (1.0, 0.0)],
        None,
        [],
        square[:2],
        [*square[:3], (None, -90.25)],
        [*square[:3], (math.nan, -90.25)],
        [*square[:3], (40.25, math.inf)],
        [*square[:3], None],
    ]
    points = [
        (40.0, -90.0),
        (40.001, -89.999),
        (None, 1.0),
        (math.nan, 1.0),
        (10.0, 179.9),
        (91.0, 0.0),
        (-41.0, 88.0),
    ]
    kinds = ["customer", "depot", "customer", "depot", "Customer", None]
    geofences = [
        (
            fence_id,
            "Made-up place",
            kinds[fence_id % len(kinds)],
            *points[fence_id % len(points)],
            polygon,
        )
        for fence_id, polygon in enumerate(polygons)
    ]
    return [*geofences, (len(geofences), "Whole world", "zone", 0.0, 0.0, whole_world)]
