"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from pingtrail import settings
from pingtrail.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are never read again once a DataFrame is materialized. Without this setting,
# Spark keeps them until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folder_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_folders_in_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the cluster's shared checkpoint directory.

    It is removed when the enclosing :func:`scratch_scope` exits or, outside a scope, when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pingtrail-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = Folder.at(spark, checkpoint_dir).temporary_child("pingtrail-")
    _folders_in_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in the block on exit. Results must be written elsewhere before then."""
    folders: list[TemporaryFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def create_writer_without_success_file(df: DataFrame) -> DataFrameWriter:
    """Create a writer that skips the _SUCCESS marker, for folders that are only read after the write returns."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and read it back.

    This truncates the lineage, lets multiple consumers share one computation, and provides
    accurate size statistics for broadcast decisions.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    with settings.override_conf(spark, _SHUFFLE_CLEANUP_CONF):
        create_writer_without_success_file(df).parquet((folder / "rows").path)
    materialized_df = spark.read.schema(df.schema).parquet((folder / "rows").path)
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folder_by_df.pop(df, None):
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
