"""Rebuild derived tables from the raw table, and simulate crashes to test recovery."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pingtrail.environment import Environment
from pingtrail.jobs.retraction import apply_retractions
from pingtrail.operators.keyed import upsert_newer
from pingtrail.streaming.cleaning import cleaning_stage
from pingtrail.streaming.positions import position_stage
from pingtrail.streaming.stage import Clock, RunRecord, Stage, wall_clock


class SimulatedCrash(RuntimeError):
    """Failure injected by :func:`simulate_crash`."""


def replay(env: Environment, clock: Clock = wall_clock) -> list[RunRecord]:
    """Rebuild the history and positions tables from the full raw table, which is not modified.

    A new build starts with empty tables and empty checkpoints. Readers use the old build until
    the new one is complete, and an interrupted replay resumes when restarted. Later runs continue
    from the replay's checkpoints. Stop running stages first.

    Retracted and expired pings remain excluded, but positions based on expired pings are preserved.
    """
    new_build = env.next_build()
    new_build.history.create(env.history.schema)
    new_build.positions.create(env.positions.schema)
    if cutoff := env.history.kept_from:
        new_build.history.expire_before(cutoff)
        expired = env.positions.read().filter(~env.history.keeps(col("event_ts")))
        new_build.positions.replace(
            upsert_newer(
                new_build.positions.read(), expired, ["truck_id"], ["event_ts"]
            )
        )
    run_records = [
        cleaning_stage(new_build).run(),
        position_stage(new_build, clock=clock).run(),
    ]
    # Files may have been retracted since an interrupted replay read them.
    apply_retractions(new_build, clock)
    new_build.release_build()
    return run_records


def simulate_crash(stage: Stage) -> bool:
    """Fail a stage after it writes its next batch but before it commits the checkpoint.

    This is the worst case for recovery, because the next run must reprocess a batch that is already
    written. Returns False if the stage had no batch to process.
    """
    crashed = False

    def write_then_fail(batch: DataFrame, batch_label: str) -> Mapping[str, int]:
        nonlocal crashed
        stage.handle(batch, batch_label)
        crashed = True
        raise SimulatedCrash(
            f"{stage.name} was failed on purpose after writing {batch_label}"
        )

    try:
        replace(stage, handle=write_then_fail).run()
    except StreamingQueryException:
        if not crashed:
            raise
    return crashed
