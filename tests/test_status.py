"""Test status reporting for the core stages, using synthetic pings and malformed lines."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pingtrail.jobs.recovery import simulate_crash
from pingtrail.jobs.status import get_stage_status
from pingtrail.streaming.cleaning import cleaning_stage
from pingtrail.streaming.ingestion import ingestion_stage
from pingtrail.streaming.stage import (
    HEARTBEAT_SECONDS,
    StageRun,
    fixed_clock,
    wall_clock,
)
from tests.builders import land_file, make_ping_line
from tests.comparison import rows


def get_status_by_stage(env, clock=wall_clock):
    return {
        stage: (*fields, rate > 0)
        for stage, *fields, rate in rows(get_stage_status(env, clock))
    }


def test_batch_is_counted_once_whether_stage_crashes_before_or_after_recording_it(
    env, monkeypatch
):
    def raise_os_error(_):
        raise OSError("power cut")

    land_file(
        env, "1 [a].json", make_ping_line("A", "2024-01-01T10:00:00Z"), "", "no ping"
    )
    assert simulate_crash(ingestion_stage(env))
    assert get_status_by_stage(env)["ingestion"] == ("failed", 0, 2, False)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StageRun, "_report", raise_os_error)
        ingestion_stage(env).run()
    assert ingestion_stage(env).run().n_batches == 1
    assert get_status_by_stage(env) == {
        "ingestion": ("stopped", 2, 0, True),
        "cleaning": ("stopped", 0, 2, False),
        "positions": ("stopped", 0, 0, False),
    }


def test_stage_is_reported_killed_when_heartbeat_expires_without_clean_shutdown(env):
    cleaning_stage(env).start(interval_seconds=60).query.stop()
    future_clock = fixed_clock(wall_clock() + timedelta(seconds=2 * HEARTBEAT_SECONDS))
    assert [
        get_status_by_stage(env, clock)["cleaning"][0]
        for clock in (wall_clock, future_clock)
    ] == ["running", "killed"]
