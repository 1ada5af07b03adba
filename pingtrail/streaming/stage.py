"""Streaming stages, each combining an input stream, a micro-batch handler and run logging."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pingtrail import settings
from pingtrail.environment import Environment
from pingtrail.operators.keyed import top_per_key
from pingtrail.sources.backlog import Backlog, Batch
from pingtrail.sources.folders import Folder
from pingtrail.sources.scratch import scratch_scope
from pingtrail.sources.tables import AppendTable

logger = logging.getLogger(__name__)

# A running stage emits a heartbeat after every batch, and at least this often.
HEARTBEAT_SECONDS = 300

# Processes one micro-batch and returns metrics; "n_input" is the row count, if available without an extra
# pass. The label is stable across retries, so writes that use it are idempotent.
BatchHandler = Callable[[DataFrame, str], Mapping[str, int]]
# Returns the processing time as a timezone-aware datetime.
Clock = Callable[[], datetime]


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def fixed_clock(now: datetime) -> Clock:
    """Return a clock fixed at ``now``, for backfills and reproducible runs."""
    return lambda: now


@dataclass(frozen=True)
class Heartbeat:
    """A liveness report with the elapsed run time and the size of the discovered input still pending."""

    seconds: float
    waiting_files: int
    waiting_bytes: int


@dataclass(frozen=True)
class RunRecord:
    """Metrics for one run of a stage. A run in progress has a heartbeat (``pulse``) instead of a duration.

    The ``source_`` fields cover all input present at the start of the run.
    """

    stage: str
    stream_id: str
    started_at: str
    duration_seconds: float | None
    source_files: int
    source_bytes: int
    n_batches: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None
    pulse: Heartbeat | None = None


RUN_RECORD_SCHEMA = """
    stage string, stream_id string, started_at timestamp, duration_seconds double, source_files long,
    source_bytes long, n_batches long, counts map<string, long>, error string,
    pulse struct<seconds: double, waiting_files: long, waiting_bytes: long>
"""
_RECEIPT_SCHEMA = "n_rows long, seconds double, paths array<string>"


@dataclass(frozen=True)
class Stage:
    """A streaming job that reads the files under ``source`` via ``stream`` and passes each batch to ``handle``.

    If ``backlog`` is set, the stream is the backlog's file listing, which is split into batches.
    """

    env: Environment
    name: str
    source: Folder
    stream: DataFrame
    progress: Folder
    handle: BatchHandler
    backlog: Backlog | None = None
    columns: tuple[str, ...] = ("*",)

    @classmethod
    def on_landing(
        cls, env: Environment, name: str, backlog: Backlog, handler: BatchHandler
    ) -> Stage:
        """Create a stage that reads lines from the landing zone. A replay does not reset its checkpoint."""
        return cls(
            env,
            name,
            backlog.folder,
            backlog.listing(),
            env.base.progress(name),
            handler,
            backlog,
        )

    @classmethod
    def following(
        cls,
        env: Environment,
        name: str,
        table: AppendTable,
        handler: BatchHandler,
        max_writes: int | None = None,
    ) -> Stage:
        """Create a stage in the current build that reads the rows appended to ``table``."""
        backlog = table.backlog(max_writes)
        return cls(
            env,
            name,
            backlog.folder,
            backlog.listing(),
            env.build.progress(name),
            handler,
            backlog,
        )

    def reading(self, *columns: str) -> Stage:
        """Return a copy of this stage that selects only ``columns`` from each batch."""
        return replace(self, columns=columns)

    def batches(self, micro_batch: DataFrame, epoch_id: int) -> Iterable[Batch]:
        """Return the pending batches for one micro-batch of the stream."""
        if self.backlog is None:
            return [Batch(0, micro_batch)]
        return self.backlog.batches(
            micro_batch, self.progress / "batches" / str(epoch_id)
        )

    def apply(self, batch: Batch, label: str) -> Mapping[str, int]:
        """Process a batch and write a receipt with its metrics. Retries keep the first one to avoid double counting."""
        start = time.perf_counter()
        with scratch_scope():
            counts = self.handle(batch.rows.select(*self.columns), label)
        receipt = {
            "n_rows": counts.get("n_input"),
            "seconds": time.perf_counter() - start,
            "paths": batch.paths,
        }
        if not (self._receipts / f"{label}.json").exists():
            self._receipts.write_note(f"{label}.json", json.dumps(receipt))
        return counts

    def receipts(self) -> DataFrame:
        """Return ``n_rows``, ``seconds`` and ``paths`` for each completed batch across all runs of this stage."""
        paths = [self._receipts.path] if self._receipts.exists() else []
        return self.env.spark.read.schema(_RECEIPT_SCHEMA).json(paths)

    def run(self) -> RunRecord:
        """Process all input that is available now, then stop."""
        return StageRun(self, {"availableNow": True}).wait()

    def start(self, interval_seconds: float) -> StageRun:
        """Start the stage in the background, polling for new input every ``interval_seconds``."""
        return StageRun(
            self, {"processingTime": f"{round(interval_seconds * 1000)} milliseconds"}
        )

    @property
    def _receipts(self) -> Folder:
        return self.progress / "receipts"


class StageRun:
    """A single run of a stage, logged from startup so that it can be monitored and is recorded even if killed."""

    def __init__(self, stage: Stage, trigger: Mapping[str, bool | str]) -> None:
        self.stage = stage
        self._start_tick = time.monotonic()
        self._counts: Counter[str] = Counter()
        self._n_batches = 0
        self._waiting = 0, 0
        self._pulse_numbers = count()
        self._started = threading.Event()
        self._ended = threading.Event()
        started_at = wall_clock().isoformat()
        usage = (stage.backlog or stage.source).usage()
        writer = stage.stream.writeStream.option(
            "checkpointLocation", stage.progress.path
        )
        self.query = writer.foreachBatch(self._on_batch).trigger(**trigger).start()
        self._record = RunRecord(
            stage.name, self.query.id, started_at, None, usage.n_files, usage.n_bytes
        )
        self._started.set()
        self._log("started", self._record)
        threading.Thread(target=self._keep_reporting, daemon=True).start()

    def wait(self) -> RunRecord:
        """Block until the stage terminates. Any failure is recorded and then raised."""
        try:
            self.query.awaitTermination()
        finally:
            record = self.stop()
        return record

    def stop(self) -> RunRecord:
        """Stop the stage and record the run. An interrupted batch is retried by the next run."""
        if self._record.duration_seconds is None:
            self._ended.set()
            self.query.stop()
            failure = self.query.exception()
            self._record = replace(
                self._so_far(),
                duration_seconds=time.monotonic() - self._start_tick,
                error=None if failure is None else str(failure),
            )
            self._log("ended", self._record)
        return self._record

    def _so_far(self) -> RunRecord:
        return replace(
            self._record, n_batches=self._n_batches, counts=dict(self._counts)
        )

    def _log(self, event: str, record: RunRecord) -> None:
        self.stage.env.run_log.write_note(
            f"{self.query.runId}-{event}.json", json.dumps(asdict(record))
        )

    def _report(self) -> None:
        heartbeat = Heartbeat(time.monotonic() - self._start_tick, *self._waiting)
        self._log(
            f"pulse-{next(self._pulse_numbers)}",
            replace(self._so_far(), pulse=heartbeat),
        )

    def _keep_reporting(self) -> None:
        while not self._ended.wait(HEARTBEAT_SECONDS) and self.query.isActive:
            self._report()

    def _on_batch(self, micro_batch: DataFrame, epoch_id: int) -> None:
        self._started.wait()
        # The stream uses a cloned session, so these config overrides do not affect other jobs.
        spark = micro_batch.sparkSession
        with settings.override_conf(
            spark,
            settings.get_small_files_conf(spark)
            | settings.get_compressed_files_conf(spark),
        ):
            self._work_off(micro_batch, epoch_id)

    def _work_off(self, micro_batch: DataFrame, epoch_id: int) -> None:
        stage = self.stage
        for batch in stage.batches(micro_batch, epoch_id):
            self._waiting = batch.waiting_files, batch.waiting_bytes
            # Numbering restarts with a new checkpoint, so include the stream ID to keep labels unique.
            label = f"{self._record.stream_id}-{epoch_id}-{batch.number}"
            counts = stage.apply(batch, label)
            logger.info(
                "%s/%s batch %d.%d: %s",
                stage.env.name,
                stage.name,
                epoch_id,
                batch.number,
                dict(counts),
            )
            self._counts.update(counts)
            self._n_batches += 1
            self._report()


def read_latest_run_records(env: Environment) -> DataFrame:
    """Return the latest record for each run in an environment."""
    records = env.spark.read.schema(RUN_RECORD_SCHEMA).json(env.run_log.create().path)
    latest_first = [desc("duration_seconds"), desc("pulse.seconds")]
    return top_per_key(
        records, ["stream_id", "started_at"], latest_first, 1, "rank"
    ).drop("rank")
