"""Trip duration prediction from the truck, origin and destination."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
)

from pingtrail.analytics.tracks import CELLS_PER_DEGREE, detect_trips
from pingtrail.functions.geo import great_circle_km, map_cell, point
from pingtrail.functions.instants import HOUR, MINUTE, seconds_between
from pingtrail.models.holdout import get_holdout_cutoff
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import materialize

# The prior estimate is a fixed two-minute overhead plus the travel time at this speed.
PRIOR_KPH = 45
PRIOR_SECONDS = 2 * MINUTE
# Effect key -> shrinkage constant (the trip count that gives 50% weight), ordered from general to specific.
EFFECTS = {"distance_band": 0.5, "lane": 0.5, "truck_id": 5.0}
_BANDS_PER_DOUBLING = 2
_TRIP_KEY = ["truck_id", "start_ts"]


@dataclass(frozen=True)
class DurationModel:
    """A distance-based prior multiplied by learned factors for the distance band, lane and truck.

    Each factor is the median residual after the preceding factors, shrunk towards 1 for small samples.
    Medians minimize absolute error and are robust to outliers such as detours. Factors are stored as
    DataFrames so the model scales with the fleet; an unseen lane or truck defaults to a factor of 1.
    """

    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, completed_trips: DataFrame) -> DurationModel:
        """Fit the model on completed trips."""
        predictions = _with_prior(completed_trips)
        effects = {}
        residual = log(seconds_between("start_ts", "end_ts")) - col("log_seconds")
        for key, shrinkage in EFFECTS.items():
            shrunk_median = (
                percentile_approx(residual, 0.5) * count("*") / (count("*") + shrinkage)
            )
            effects[key] = materialize(
                predictions.groupBy(key).agg(shrunk_median.alias("effect"))
            )
            predictions = _apply_effect(predictions, key, effects[key])
        return cls(effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to trips that have a truck ID, a start time, and start and end coordinates."""
        predictions = _with_prior(trips)
        for key, effect in self.effects.items():
            predictions = _apply_effect(predictions, key, effect)
        return predictions.select(
            *trips.columns, exp("log_seconds").alias("predicted_seconds")
        )


def backtest_durations(pings: DataFrame) -> DataFrame:
    """Return actual and predicted seconds for the last two days' trips, training on trips that ended earlier."""
    trips = materialize(detect_trips(pings))
    cutoff = get_holdout_cutoff(pings)
    model = DurationModel.fit(trips.filter(col("end_ts") < cutoff))
    return model.predict(trips.filter(col("start_ts") >= cutoff)).select(
        *_TRIP_KEY,
        seconds_between("start_ts", "end_ts").alias("actual_seconds"),
        "predicted_seconds",
    )


def _with_prior(trips: DataFrame) -> DataFrame:
    log_seconds = log(
        PRIOR_SECONDS
        + great_circle_km(point("start_"), point("end_")) / PRIOR_KPH * HOUR
    )
    endpoint_cells = [
        struct(*map_cell(point(prefix), CELLS_PER_DEGREE))
        for prefix in ("start_", "end_")
    ]
    return trips.withColumns(
        {
            "log_seconds": log_seconds,
            "distance_band": floor(log_seconds / math.log(2) * _BANDS_PER_DOUBLING),
            "lane": sort_array(array(*endpoint_cells)),
        }
    )


def _apply_effect(predictions: DataFrame, key: str, effect: DataFrame) -> DataFrame:
    joined = join_lookup(predictions, effect, [key], _TRIP_KEY)
    return joined.withColumn(
        "log_seconds", col("log_seconds") + coalesce("effect", lit(0.0))
    ).drop("effect")
