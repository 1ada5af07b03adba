"""Time-based split of the ping history into training and holdout periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from pingtrail.functions.instants import HOUR, add_seconds

HOLDOUT_SECONDS = 48 * HOUR


def get_holdout_cutoff(
    pings: DataFrame, holdout_seconds: int = HOLDOUT_SECONDS
) -> Column:
    """Return the latest ``ingestion_ts`` minus ``holdout_seconds`` as a constant timestamp column."""
    (micros,) = pings.select(
        unix_micros(add_seconds(F.max("ingestion_ts"), -holdout_seconds))
    ).first()
    return timestamp_micros(lit(micros).cast("long"))
