"""Archive landed files as numbered lines, for use in landing reports and for restoring files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.landing import create_split_backlog
from pingtrail.sources.scratch import materialize
from pingtrail.sources.tables import AppendTable
from pingtrail.streaming.stage import Stage


def get_archived_lines_table(env: Environment) -> AppendTable:
    """Return the table of all lines from landed files, including blank and malformed ones."""
    return AppendTable(env.base.table("landing_lines")).create(schemas.LANDED_LINES)


def line_archive_stage(env: Environment, max_files: int | None = None) -> Stage:
    """Append each line from new files, with its source file, line number and file timestamp."""
    archive = get_archived_lines_table(env)

    def archive_batch(lines_df: DataFrame, label: str) -> dict[str, int]:
        return {"n_input": archive.append(_add_line_numbers(lines_df), label)}

    return Stage.on_landing(
        env, "line_archive", create_split_backlog(env.landing, max_files), archive_batch
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``, each line's position in its source file.

    A large file is read by many tasks, none of which knows how many lines precede its split. The first pass counts
    the lines per split and the second adds the offsets, so no file is sorted or moved to a single partition.
    """
    # Spark reads each split in order and assigns splits to partitions deterministically.
    indexed_df = lines_df.withColumn("_row_id", monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy("source_file", "split").agg(
        count("*").alias("n"), F.max("_row_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("source_file").orderBy("split"))
    offsets_df = materialize(
        split_stats_df.select("split", (last_line_no - col("last_id")).alias("_offset"))
    )
    joined_df = join_lookup(indexed_df, offsets_df, ["split"], ["_row_id"])
    return joined_df.select(
        *lines_df.columns, (col("_row_id") + col("_offset")).alias("line_no")
    )
