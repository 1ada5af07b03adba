"""Retract already processed pings that came from faulty source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if

from pingtrail.environment import Environment
from pingtrail.functions.validation import is_valid
from pingtrail.jobs.maintenance import DEFAULT_FILE_BYTES
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import filter_new_rows
from pingtrail.operators.pings import (
    deduplicate_by_identity,
    get_latest_pings,
    filter_valid_pings,
    with_identity,
    with_instant,
)
from pingtrail.schemas import LINEAGE, PING_KEY
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from pingtrail.streaming.cleaning import (
    get_cleaned_event_ids_table,
    get_retracted_files_table,
    exclude_retracted_pings,
)
from pingtrail.streaming.positions import upsert_positions, position_stage
from pingtrail.streaming.stage import Clock, wall_clock


def find_faulty_files(raw: DataFrame, min_invalid_percent: int = 10) -> DataFrame:
    """Return files in which at least ``min_invalid_percent`` percent of rows, including duplicates, are invalid."""
    n_rows = count("*").alias("n_rows")
    n_invalid = count_if(~is_valid(col("instant"))).alias("n_invalid")
    file_stats = with_instant(raw).groupBy("source_file").agg(n_rows, n_invalid)
    return file_stats.filter(
        100 * col("n_invalid") >= min_invalid_percent * col("n_rows")
    )


def retract_files(
    env: Environment, files: DataFrame, clock: Clock = wall_clock
) -> list[str]:
    """Undo the effects of each ``source_file`` on history and positions, and return the affected dates.

    The raw table keeps the files' rows. File names are recorded first, so later runs and replays skip them,
    and any later retraction completes an interrupted one. Stop running stages first.
    """
    retracted_files = get_retracted_files_table(env)
    new_files = filter_new_rows(
        retracted_files.read(),
        files.select("source_file").dropna().distinct(),
        ["source_file"],
    )
    retracted_files.append(new_files)
    # Catch up the position stage first: it consumes history writes and would otherwise apply retracted pings later.
    position_stage(env, clock=clock).run()
    return apply_retractions(env, clock)


def apply_retractions(env: Environment, clock: Clock = wall_clock) -> list[str]:
    """Replace each retracted ping with its earliest remaining duplicate, or delete it. Return the affected dates.

    Only those partitions and any pending compaction are rewritten. The history table is written last, because
    a retry detects unfinished work from the retracted pings still in it. Expired pings are not affected.
    """
    history = env.history
    retracted_files = get_retracted_files_table(env)
    if not retracted_files.writes.children():
        return []
    dates_metric = collect_set(history.row_date)
    with scratch_scope():
        matched_pings = join_lookup(
            history.read(),
            retracted_files.read(),
            ["source_file"],
            PING_KEY,
            "left_semi",
        )
        retracted_pings, retracted_dates = materialize_with_metric(
            with_identity(matched_pings), dates_metric
        )
        if not retracted_dates:
            return []
        replacements, replacement_dates = materialize_with_metric(
            _find_replacement_pings(env, retracted_pings), dates_metric
        )
        _correct_positions(env, retracted_pings, replacements, clock)
        if env.uses_event_ids:
            retracted_ids = retracted_pings.select("event_id").dropna()
            get_cleaned_event_ids_table(env).forget(
                filter_new_rows(replacements, retracted_ids, ["event_id"])
            )

        def apply_corrections(pings: DataFrame) -> DataFrame:
            return exclude_retracted_pings(env, pings).unionByName(replacements)

        affected_dates = sorted({*retracted_dates, *replacement_dates})
        history.rewrite(affected_dates, apply_corrections, DEFAULT_FILE_BYTES, PING_KEY)
    return affected_dates


def _find_replacement_pings(env: Environment, retracted_pings: DataFrame) -> DataFrame:
    history = env.history
    raw = exclude_retracted_pings(env, env.raw.read().select(*history.schema.names))
    valid_pings = with_identity(filter_valid_pings(raw))
    retracted_keys = retracted_pings.select("identity")
    duplicates = join_lookup(
        valid_pings, retracted_keys, ["identity"], LINEAGE.names, "left_semi"
    ).drop("identity")
    return deduplicate_by_identity(duplicates).filter(history.keeps(col("event_ts")))


def _correct_positions(
    env: Environment, retracted_pings: DataFrame, replacements: DataFrame, clock: Clock
) -> None:
    positions = env.positions.read()
    affected_trucks = materialize(
        positions.join(retracted_pings, list(PING_KEY), "left_semi").select("truck_id")
    )
    truck_pings = join_lookup(
        env.history.read(), affected_trucks, ["truck_id"], ["event_ts"], "left_semi"
    )
    latest = get_latest_pings(
        exclude_retracted_pings(env, truck_pings).unionByName(replacements)
    )
    env.positions.replace(
        upsert_positions(
            filter_new_rows(retracted_pings, positions, PING_KEY),
            latest,
            env.roster.read(),
            clock,
        )
    )
