"""Test that stored tables are not collected to the driver when joined to a batch. Pings and file names are synthetic."""

import re

import pytest

from pingtrail import schemas
from pingtrail.plans import tracking
from pingtrail.sources.tables import Table
from pingtrail.streaming.positions import position_stage
from tests.builders import (
    at,
    make_df,
    history,
    make_ping,
    make_ping_line,
    make_truck,
    write_dataset,
)
from tests.comparison import assert_same_rows, rows

# Each subsequent file repeats the first file's event ID with a later timestamp.
LANDED_ROWS = [
    (
        f"{file_no}.json",
        line_no,
        at(0),
        make_ping_line(
            "A",
            f"2024-03-02T1{file_no}:0{line_no}:00Z",
            latitude=file_no,
            event_id=event_id,
        ),
    )
    for file_no, event_ids in enumerate(["a", "ba", "ca"])
    for line_no, event_id in enumerate(event_ids, start=1)
]


@pytest.fixture
def joins_on(monkeypatch, capsys):
    """Return a function that finds the join strategies used for a join key in the plans of all table writes so far."""
    original_draft = Table._draft

    def explain_and_draft(self, df, **subfolders):
        df.explain()
        return original_draft(self, df, **subfolders)

    monkeypatch.setattr(Table, "_draft", explain_and_draft)
    return lambda join_key: set(
        re.findall(rf"(\w+Join) \[{join_key}#\d+\]", capsys.readouterr().out)
    )


def test_position_update_does_not_broadcast_roster(spark, env, joins_on):
    env.roster.replace(make_df(spark, [make_truck("A")], schemas.ROSTER))
    env.history.append(history(spark, [make_ping("A", 0), make_ping("B", 0)]))
    position_stage(env).run()
    assert_same_rows(
        rows(env.positions.read().select("truck_id", "driver")),
        [("A", "Ada"), ("B", None)],
    )
    assert joins_on("truck_id") == {"SortMergeJoin"}


def test_cleaning_does_not_broadcast_stored_event_ids(spark, tmp_path, joins_on):
    dataset = write_dataset(
        tmp_path,
        landing_lines=LANDED_ROWS,
        silver_pings=[make_ping("B", 0)],
        truck_details=[make_truck("A")],
    )
    positions_df = tracking.adopt_event_ids(spark, dataset).select(
        "truck_id", "latitude", "driver", "n_history"
    )
    assert_same_rows(rows(positions_df), [("A", 2.0, "Ada", 3), ("B", 40.0, None, 1)])
    assert joins_on("event_id") == {"SortMergeJoin"}


def test_event_deduplication_does_not_broadcast_stored_keys(spark, tmp_path, joins_on):
    events_df = tracking.dedupe_by_event_id(
        spark, write_dataset(tmp_path, landing_lines=LANDED_ROWS)
    )
    first_seen_files = [("a", "0.json"), ("b", "1.json"), ("c", "2.json")]
    assert_same_rows(
        rows(events_df.select("event_id", "source_file")), first_seen_files
    )
    assert joins_on("identity") == {"SortMergeJoin"}
