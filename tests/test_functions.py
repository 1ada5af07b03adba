"""Tests for column expressions. All malformed timestamps and lines are synthetic."""

import json
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pingtrail import schemas
from pingtrail.functions.geo import cell_id, decode_cell_id, great_circle_km, point
from pingtrail.functions.instants import floor_div, parse_timestamp, utc_date, utc_hour
from pingtrail.functions.json_lines import with_field_types, with_parsed_record
from pingtrail.functions.validation import is_valid, rejection_reasons
from pingtrail.operators.pings import parse_json_lines, with_instant
from tests import brute_force
from tests.builders import make_df
from tests.comparison import rows

TEN_AM = datetime(2024, 3, 7, 10)


def test_parses_only_complete_iso_timestamps(any_spark):
    cases = {
        "2024-03-07T10:00:00Z": TEN_AM,
        "2024-03-07 10:00:00": TEN_AM,
        "2024-03-07T04:00:00-06:00": TEN_AM,
        "2024-03-07T15:30:00.000+05:30": TEN_AM,
        "2024-03-07T10:00:00.25": TEN_AM.replace(microsecond=250000),
        "2024-02-29T23:59:59.999999Z": datetime(2024, 2, 29, 23, 59, 59, 999999),
    }
    malformed = [
        "",
        "now",
        "2024",
        "2024-03-07",
        "10:00:00",
        "07/03/2024 10:00",
        "0000-00-00 00:00:00",
        None,
    ]
    invalid = [
        "2023-02-29T10:00:00Z",
        "2024-03-07T24:00:00",
        "2024-03-07T10:60:00",
        "2024-03-07T10:00:00Z\n",
    ]
    cases |= dict.fromkeys(malformed + invalid)
    df = make_df(any_spark, zip(cases), "text string")
    assert dict(rows(df.select("text", parse_timestamp(F.col("text"))))) == cases


def test_date_and_hour_use_utc_including_before_epoch(strained):
    df = make_df(
        strained,
        [
            (datetime(2024, 3, 7, 23, 59),),
            (datetime(1969, 12, 31, 23, 59, 59, 999999),),
        ],
        "ts timestamp",
    )
    assert rows(df.select(utc_date("ts"), utc_hour("ts"))) == [
        (date(2024, 3, 7), 23),
        (date(1969, 12, 31), 23),
    ]


def test_floor_division_is_exact_beyond_float_precision(spark):
    values = [0, 6, -1, -7, -8, 2**62 + 1, -(2**62) - 1]
    assert rows(
        make_df(spark, zip(values), "n long").select(floor_div(F.col("n"), 7))
    ) == [(n // 7,) for n in values]


def test_great_circle_distance(spark):
    pairs = [
        (40, -90, 40, -90),
        (0, 0, 0, 180),
        (10, 179.9, 10, -179.9),
        (90, 0, 90, 77),
        (41.9, -87.6, -41.9, 92.4),
    ]
    pairs_df = make_df(
        spark,
        [*pairs, (None, 0, 0, 0)],
        "a_latitude double, a_longitude double, b_latitude double, b_longitude double",
    )
    *distances, null_distance = (
        km for (km,) in rows(pairs_df.select(great_circle_km(point("a_"), point("b_"))))
    )
    assert distances[0] == 0 and null_distance is None
    assert distances == pytest.approx(
        [brute_force.km(pair[:2], pair[2:]) for pair in pairs], abs=1e-3
    )


def test_cell_ids_preserve_sort_order_and_round_trip(spark):
    cells = [
        (row, col)
        for row in (-90000, -1, 0, 1, 90000)
        for col in (-180000, -1, 0, 180000)
    ]
    ids_df = make_df(spark, cells, "row int, col int").select(
        cell_id(F.col("row"), F.col("col")).alias("id")
    )
    assert rows(ids_df.orderBy("id").select(*decode_cell_id(F.col("id")))) == cells


def test_ping_is_valid_iff_it_has_no_rejection_reasons(spark):
    event_ts = "2024-03-07T10:00:00Z"
    cases = {
        ("", 0.0, 0.0, event_ts): "",
        ("A", 90.0, -180.0, "2043-01-01 00:00:00"): "",
        ("A", 90.000001, math.inf, event_ts): "bad_latitude,bad_longitude",
        ("A", math.nan, None, ""): "bad_time,bad_latitude,missing_longitude",
        (
            None,
            None,
            math.nan,
            None,
        ): "missing_id,missing_time,missing_latitude,bad_longitude",
    }
    raw_df = with_instant(make_df(spark, cases, schemas.PAYLOAD))
    ts_col = F.col("instant")
    assert rows(raw_df.select(rejection_reasons(ts_col), is_valid(ts_col))) == [
        (reasons, not reasons) for reasons in cases.values()
    ]


def test_json_fields_are_parsed_independently(spark):
    all_nulls = (None, None, None, None)
    cases = {
        '{"truck_id": " A\\u2011", "latitude": 1, "longitude": "-2.5e0", "event_ts": " x "}': (
            " A‑",
            1.0,
            -2.5,
            " x ",
        ),
        '{"truck_id": "first", "truck_id": "last", "latitude": 1, "latitude": null}': (
            "last",
            None,
            None,
            None,
        ),
        '{"truck_id": 7, "latitude": "n/a", "longitude": 3, "event_ts": [true]}': (
            "7",
            None,
            3.0,
            "[true]",
        ),
        '{"latitude": 1e999, "longitude": "Infinity"}': (None, math.inf, None, None),
        '{"truck_id": 1.10, "n": "\\"2", "event_ts": 1709805600.123}': (
            "1.10",
            None,
            None,
            "1709805600.123",
        ),
        '{"truck_id": -0, "latitude": 1.50, "event_ts": {"a": [1e999, "3"]}}': (
            "-0",
            1.5,
            None,
            '{"a":[1e999,"3"]}',
        ),
        '{"latitude": "\\"Infinity\\""}': all_nulls,
        '{"truck_id": "A"},{"__end_of_line__":""}]} junk': all_nulls,
        '{"latitude": "0x10", "longitude": "1f"}': all_nulls,
        '{"Truck_Id": "A", "trailer": {"truck_id": "T"}}': all_nulls,
        '{"truck_id": "A", "latitude": NaN}': all_nulls,
        '{"truck_id": "A"}, {"truck_id": "B"}': all_nulls,
        '{"truck_id": "A"}] ': all_nulls,
        '[{"truck_id": "A"}]': all_nulls,
    }
    assert rows(
        parse_json_lines(make_df(spark, zip(cases), "raw_line string"), schemas.PAYLOAD)
    ) == list(cases.values())


def generate_malformed_lines(n: int) -> list[str]:
    """Return `n` random mutations of a line containing every JSON value type. Some remain valid JSON."""
    rng = random.Random(1)
    line = r'{"id": "a\"b\\", "n": -1.5e3, "o": {"id": [1, {}], "id": 2}, "t": true, "z": null, "n": "5", "éé": []}'
    spans = (
        sorted(
            (
                start := rng.randrange(len(line) + 1),
                min(len(line), start + rng.choice([0, 1, 2, 9, 99])),
            )
        )
        for _ in range(n)
    )
    return [
        line[:start] + rng.choice(["", "", *'{}[]",:\\ x1']) + line[end:]
        for start, end in spans
    ]


def test_malformed_line_parsing_matches_strict_json_parser(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    lines_df = make_df(spark, zip(generate_malformed_lines(4000)), "raw_line string")
    n_objects = 0
    for line, fields, record, names in rows(
        with_parsed_record(with_field_types(lines_df), ["id"])
    ):
        try:
            parsed = json.loads(line)
        except json.JSONDecodeError:
            parsed = None
        if not isinstance(parsed, dict):
            assert (record, names, fields) == (None, None, None), line
            continue
        n_objects += 1
        assert record["id"] == parsed.get("id") or not isinstance(
            parsed["id"], str
        ), line
        assert set(names) == set(parsed), line
        assert dict(field.values() for field in fields) == {
            name: json_types[type(value)] for name, value in parsed.items()
        }, line
    assert 400 < n_objects < 3600
