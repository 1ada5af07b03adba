"""Readers for fleet data external to an environment: individual tables and complete datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pingtrail import schemas


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or folder with ``schema``. The extension selects CSV with a header or JSON Lines, else Parquet.

    Malformed records fail the read, since loading them as nulls would overwrite valid values.
    """
    reader = spark.read.schema(schema)
    extension = path.rstrip("/").rpartition(".")[2].lower()
    if extension == "csv":
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    if extension in ("json", "jsonl"):
        return reader.json(path, mode="FAILFAST")
    return reader.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``<path>/<name>.parquet``, each a file or a folder, read with explicit schemas."""

    spark: SparkSession
    path: str

    @property
    def lines(self) -> DataFrame:
        """Archived landing files, one row per line."""
        return self._read("landing_lines", schemas.LANDED_LINES)

    @property
    def raw(self) -> DataFrame:
        """Raw pings as ingested (bronze)."""
        return self._read("bronze_pings", schemas.RAW)

    @property
    def pings(self) -> DataFrame:
        """Cleaned ping history (silver)."""
        return self._read("silver_pings", schemas.HISTORY)

    @property
    def positions(self) -> DataFrame:
        """Stored positions, one per truck (gold)."""
        return self._read("gold_truck_positions", schemas.POSITIONS)

    @property
    def roster(self) -> DataFrame:
        """Initial truck details, before any updates are applied."""
        return self._read("truck_details", schemas.ROSTER)

    @property
    def updates(self) -> DataFrame:
        """Roster update records."""
        return self._read("truck_updates", schemas.ROSTER_UPDATES)

    @property
    def fences(self) -> DataFrame:
        """Geofences for depots, customer sites and zones."""
        return self._read("geofences", schemas.GEOFENCES)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_records(self.spark, f"{self.path}/{table_name}.parquet", schema)
