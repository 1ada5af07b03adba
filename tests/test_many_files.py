"""Tests that small files do not each get their own Spark task. Pings and file names are synthetic."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from pingtrail import schemas
from pingtrail.functions.json_lines import may_have_other_fields
from pingtrail.jobs.status import get_stage_status
from pingtrail.plans import administration, monitoring, tracking
from pingtrail.plans.trial import land_all_files
from pingtrail.settings import override_conf
from pingtrail.sources.folders import Folder
from pingtrail.sources.landing import create_line_backlog, restore_files
from pingtrail.streaming.ingestion import ingestion_stage, get_known_fields_table
from pingtrail.streaming.tracking import ContinuousTracking
from tests.builders import DAY, at, make_df, land_file, make_ping_line, write_dataset
from tests.comparison import rows

N_FILES = 240
TEN_AM = "2024-01-01T10:00:00Z"
LANDED_ROWS = [
    (f"{n:03d}.json", 1, at(n * 2 // N_FILES * DAY), make_ping_line(f"T{n}", TEN_AM))
    for n in range(N_FILES)
]


@contextmanager
def capture_stage_task_counts(spark):
    """Yield a list that is filled on exit with the task count of each Spark stage started in the block."""
    tracker = spark.sparkContext.statusTracker()
    task_counts = []

    def get_next_stage_id():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield task_counts
    task_counts.extend(
        stage.numTasks
        for stage in map(
            tracker.getStageInfo, range(first_stage_id, get_next_stage_id())
        )
        if stage
    )


def default_listing_parallelism(spark):
    """Override the test session's file listing parallelism with Spark's default."""
    return override_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"}
    )


def land_all(env):
    land_all_files(env, make_df(env.spark, LANDED_ROWS, schemas.LANDED_LINES))


def test_streaming_stages_and_status_avoid_per_file_listing_tasks(spark, env):
    land_all(env)
    with default_listing_parallelism(spark), capture_stage_task_counts(
        spark
    ) as task_counts, ContinuousTracking(env, interval_seconds=0.2) as pipeline:
        pipeline.catch_up()
        status = rows(
            get_stage_status(env).select("state", "rows_read", "rows_waiting")
        )
    assert status == [("running", N_FILES, 0)] * 3
    assert max(task_counts) < N_FILES / 4


def test_backlog_counts_remaining_rows_of_partially_read_delivery(spark, env):
    land_all(env)
    land_file(env, "seal", make_ping_line("A", TEN_AM))
    backlog = create_line_backlog(env.landing, max_files=100)
    files_df = spark.read.load(
        env.landing.path, format="binaryFile", recursiveFileLookup=True
    ).select("path", "length")
    processed_paths, batch_counts = [], []
    for batch in backlog.batches(files_df, env.folder / "notes"):
        processed_paths += [(path,) for path in batch.paths]
        batch_counts.append(
            (
                batch.rows.count(),
                backlog.count_waiting(
                    spark.createDataFrame(processed_paths, "path string")
                ),
            )
        )
    assert batch_counts == [(100, 141), (100, 41), (41, 0)]


def test_input_metrics_exclude_seal_marker(env):
    land_all(env)
    record = ingestion_stage(env).run()
    assert (record.source_files, record.source_bytes) == (
        N_FILES,
        sum(len(text) + 1 for *_, text in LANDED_ROWS),
    )


def test_small_files_share_tasks_without_recommended_settings(spark, env):
    land_all(env)
    open_cost_key = "spark.sql.files.openCostInBytes"
    with override_conf(
        spark, {open_cost_key: "4m", "spark.sql.files.minPartitionNum": "2"}
    ):
        spark.conf.unset(open_cost_key)
        ingestion_stage(env).run()
        assert spark.conf.get(open_cost_key, None) is None
    assert env.raw.read().count() == N_FILES and len(env.raw.read().inputFiles()) <= 3


def test_streaming_stage_polls_without_a_task_per_folder(spark, env):
    for name, _, _, text in LANDED_ROWS:
        for gateway in ("north", "south"):
            folder = Path(env.landing.path, f"{gateway}-{name}")
            folder.mkdir()
            (folder / name).write_text(text)
    with default_listing_parallelism(spark), capture_stage_task_counts(
        spark
    ) as task_counts, ContinuousTracking(env, interval_seconds=0.2) as pipeline:
        pipeline.catch_up()
        assert len(spark.streams.active) == 3
    assert env.raw.read().count() == 2 * N_FILES and max(task_counts) < N_FILES / 4


def test_restored_files_match_across_file_systems_with_no_sidecars_when_mounted(
    spark, tmp_path
):
    names = ["a.json", "b=1 %41+[é]*{}^#'\\.json", "_gw:1.json", None]
    lines = [
        (name, n, at(0), text)
        for name in names
        for n, text in enumerate([" x ", None, "", "é last"], 1)
    ]
    archived_df = make_df(spark, lines, schemas.LANDED_LINES).withColumn("wave", lit(0))
    mounted_dir = tmp_path / "mounted"
    remote_dir = tmp_path / "remote"
    mount_conf = {"fs.viewfs.mounttable.restored.link./data": tmp_path.as_uri()}
    with override_conf(
        spark, mount_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        for root in (
            Folder.at(spark, str(mounted_dir)),
            Folder.at(spark, "viewfs://restored/data/remote"),
        ):
            assert list(
                restore_files(archived_df, (root / "landing").create(), root)
            ) == [0]

    def read_contents(root, pattern):
        return sorted(
            (file.parent.name, file.read_bytes())
            for file in root.rglob(f"source_file=*/{pattern}")
        )

    assert read_contents(mounted_dir, "*") == read_contents(remote_dir, "part-*")
    assert [text for _, text in read_contents(mounted_dir, "*")] == [
        " x \n\n\né last\n".encode()
    ] * len(names)


def test_reparses_only_lines_that_may_contain_new_fields(spark, env):
    skipped_lines = ['{"a": 1, "b" : "x:y"}', "no ping", '{"b": 1, "a": 2, "b": 3}']
    new_field_lines = [
        '{"xa": 1}',
        '{"c"\t: 1}',
        '{"x\\"a": 1}',
        '{"\\u0064": 1}',
        '{"": 1}',
        '{"A": {"inner": 1}}',
    ]
    lines_df = make_df(spark, zip(skipped_lines + new_field_lines), "raw_line string")
    candidates_df = lines_df.filter(
        may_have_other_fields(col("raw_line"), ["a", "b", "x.", ""])
    )
    assert sorted(rows(candidates_df)) == sorted(zip(new_field_lines))
    land_file(env, "1.json", *skipped_lines, *new_field_lines)
    ingestion_stage(env).run()
    assert {name for name, _ in rows(get_known_fields_table(env).read())} == {
        "a",
        "b",
        "xa",
        "c",
        'x"a',
        "d",
        "",
        "A",
    }


def test_large_files_are_distributed_across_tasks(spark, env):
    land_all(env)
    for file_index in range(16):
        land_file(
            env, f"large-{file_index}.json", *[make_ping_line("A", TEN_AM)] * 2000
        )
    with override_conf(spark, {"spark.sql.files.minPartitionNum": "8"}):
        ingestion_stage(env).run()
    rows_per_task = [
        n for _, n in rows(env.raw.read().groupBy("_metadata.file_path").count())
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


@pytest.mark.parametrize(
    "job",
    [
        tracking.catch_up_all_layers,
        administration.widen_raw_table,
        monitoring.job_health_report,
        tracking.adopt_event_ids,
        tracking.dedupe_by_event_id,
    ],
)
def test_end_to_end_job_avoids_a_task_per_landed_file(spark, tmp_path, job):
    data = write_dataset(tmp_path, landing_lines=LANDED_ROWS)
    with default_listing_parallelism(spark), capture_stage_task_counts(
        spark
    ) as task_counts:
        assert not job(spark, data).isEmpty()
    assert max(task_counts) < N_FILES / 4
