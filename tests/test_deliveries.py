"""Tests that a delivery's `seal` marker avoids redundant file listing. Pings and file names are synthetic."""

from pathlib import Path

import pytest

from pingtrail import schemas
from pingtrail.jobs.recovery import simulate_crash
from pingtrail.plans import administration, monitoring, tracking
from pingtrail.plans.trial import land_all_files, land_by_date
from pingtrail.settings import INGESTION_BATCH_BYTES, override_conf
from pingtrail.sources import backlog
from pingtrail.sources.folders import Folder
from pingtrail.streaming.ingestion import ingestion_stage
from tests.builders import DAY, at, make_df, land_file, make_ping_line, write_dataset

N_FILES = 6
LANDED_ROWS = [
    (
        f"{n}.json",
        1,
        at(n // 3 * DAY),
        make_ping_line(f"T{n}", "2024-01-01T10:00:00Z", event_id=f"e{n}"),
    )
    for n in range(N_FILES)
]
TOTAL_BYTES = sum(len(text) + 1 for *_, text in LANDED_ROWS)


@pytest.fixture
def landed(env):
    land_all_files(env, make_df(env.spark, LANDED_ROWS, schemas.LANDED_LINES))
    return env


@pytest.fixture
def listed_deliveries(monkeypatch):
    """Record a delivery's path each time Spark is asked to list it."""
    listed_paths = []
    original_open = backlog.Backlog._open

    def spy_open(self, spark, paths, read):
        paths = list(paths)
        listed_paths.extend(path for path in paths if path.endswith("/_contents"))
        return original_open(self, spark, paths, read)

    monkeypatch.setattr(backlog.Backlog, "_open", spy_open)
    return listed_paths


@pytest.mark.parametrize(
    "job",
    [
        administration.widen_raw_table,
        monitoring.job_health_report,
        tracking.adopt_event_ids,
        tracking.dedupe_by_event_id,
    ],
)
def test_job_lists_each_delivery_once(spark, tmp_path, listed_deliveries, job):
    assert (
        job(spark, write_dataset(tmp_path, landing_lines=LANDED_ROWS)).count()
        == N_FILES
    )
    assert len(listed_deliveries) == len(set(listed_deliveries)) > 1


@pytest.mark.parametrize(
    ("limit", "n_batches"), [(TOTAL_BYTES, 1), (TOTAL_BYTES - 1, 2)]
)
@pytest.mark.parametrize("states_size", [True, False])
def test_splits_delivery_only_above_batch_size_limit(
    spark, landed, limit, n_batches, states_size
):
    if not states_size:
        (marker_path,) = Path(landed.landing.path).glob("*/seal")
        marker_path.with_name(".seal.crc").unlink()
        marker_path.write_text("seal")
    with override_conf(spark, {INGESTION_BATCH_BYTES: str(limit)}):
        record = ingestion_stage(landed).run()
    assert (record.n_batches, record.source_files, record.source_bytes) == (
        n_batches,
        N_FILES,
        TOTAL_BYTES,
    )
    assert landed.raw.read().count() == N_FILES


@pytest.mark.parametrize(("before", "after"), [(None, 2), (2, None)])
def test_retry_preserves_batch_boundaries_when_limit_changes(landed, before, after):
    assert simulate_crash(ingestion_stage(landed, max_files=before))
    ingestion_stage(landed, max_files=after).run()
    assert sorted(row.source_file for row in landed.raw.read().collect()) == [
        name for name, *_ in LANDED_ROWS
    ]


def test_run_records_delivery_sizes_without_listing_files(spark, env, monkeypatch):
    monkeypatch.setattr(
        Folder, "usage", lambda folder: pytest.fail(f"walked through {folder.path}")
    )
    records = [
        ingestion_stage(env).run()
        for _ in land_by_date(env, make_df(spark, LANDED_ROWS, schemas.LANDED_LINES))
    ]
    sizes = [(record.source_files, record.source_bytes) for record in records]
    assert sizes == [(N_FILES // 2, TOTAL_BYTES // 2), (N_FILES, TOTAL_BYTES)]


def test_source_metrics_include_files_outside_deliveries(landed):
    land_file(landed, "loose.json", "{}")
    record = ingestion_stage(landed).run()
    assert (record.source_files, record.source_bytes) == (
        N_FILES + 1,
        TOTAL_BYTES + len("{}\n"),
    )
