"""The end-to-end pipeline from landing files to positions, run once or continuously."""

from __future__ import annotations

from contextlib import ExitStack
from types import TracebackType

from pingtrail.environment import Environment
from pingtrail.streaming.cleaning import cleaning_stage
from pingtrail.streaming.ingestion import ingestion_stage
from pingtrail.streaming.positions import position_stage
from pingtrail.streaming.stage import Clock, StageRun, RunRecord, Stage, wall_clock


def build_tracking_stages(
    env: Environment, max_files: int | None = None, clock: Clock = wall_clock
) -> list[Stage]:
    """Build the ingestion, cleaning and position stages, in order. ``max_files`` limits the ingestion batch size."""
    return [
        ingestion_stage(env, max_files, clock),
        cleaning_stage(env),
        position_stage(env, clock=clock),
    ]


def run_tracking(
    env: Environment, max_files: int | None = None, clock: Clock = wall_clock
) -> list[RunRecord]:
    """Process each stage's backlog sequentially. If a stage fails, downstream stages do not run."""
    return [stage.run() for stage in build_tracking_stages(env, max_files, clock)]


class ContinuousTracking:
    """Context manager that runs all three stages concurrently.

    It is safe to stop at any time. Call :meth:`catch_up` first to drain pending input.
    """

    def __init__(
        self,
        env: Environment,
        interval_seconds: float,
        max_files: int | None = None,
        clock: Clock = wall_clock,
    ) -> None:
        self._stages = build_tracking_stages(env, max_files, clock)
        self._interval_seconds = interval_seconds
        self._runs: dict[str, StageRun] = {}
        self._stops = ExitStack()

    def __enter__(self) -> ContinuousTracking:
        with ExitStack() as stack:
            for stage in reversed(self._stages):
                run = stage.start(self._interval_seconds)
                stack.callback(run.stop)
                self._runs = {stage.name: run} | self._runs
            self._stops = stack.pop_all()
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._stops.close()
        self._runs.clear()

    def stop(self, stage: str) -> RunRecord:
        """Stop the named stage, leaving its pending input for its next run. The other stages keep running."""
        return self._runs.pop(stage).stop()

    def await_ingestion(self) -> None:
        """Block until every file landed so far is in the raw table. Downstream stages keep running."""
        self._runs["ingestion"].query.processAllAvailable()

    def catch_up(self) -> None:
        """Block until each running stage, in pipeline order, has processed all available input."""
        for run in self._runs.values():
            run.query.processAllAvailable()

    def watch(self) -> None:
        """Block until any stage terminates, raising its exception if it failed."""
        while self._runs and not any(
            run.query.awaitTermination(1) for run in self._runs.values()
        ):
            pass
