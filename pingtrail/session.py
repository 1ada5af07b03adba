"""SparkSession builders with the recommended configuration. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default 4 MB open cost overweights small landing files, leaving large files in too few tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Micro-batches and iterations repeat the same plans, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "pingtrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # With a class loader per stream, every run would recompile the same plans.
        "spark.sql.artifact.isolation.enabled": "false",
        # For batch workloads, GC throughput matters more than short pauses.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    }
    return build_session(settings={**local_conf, **(settings or {})})
