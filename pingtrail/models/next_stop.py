"""Predict where a stopped truck will stop next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    count,
    lit,
    struct,
    transform,
)

from pingtrail.analytics.tracks import CELLS_PER_DEGREE, flag_stops_known_before
from pingtrail.functions.geo import cell_id, decode_cell_id, map_cell, point
from pingtrail.models.holdout import get_holdout_cutoff
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import max_row_per_key
from pingtrail.operators.sequences import TimeSlicing, with_neighbours
from pingtrail.sources.scratch import materialize

# The columns each Markov model conditions on, all available at prediction time.
CONTEXTS = (
    ("truck_id", "previous_cell", "cell"),
    ("truck_id", "cell"),
    ("previous_cell", "cell"),
    ("cell",),
    ("truck_id",),
)
# Added to each context's transition count to down-weight rarely observed contexts.
SMOOTHING_PSEUDOCOUNT = 2
_STOP_KEY = ["truck_id", "start_ts"]


def build_stop_sequence(stops: DataFrame) -> DataFrame:
    """Return each stop with its ``cell`` and the ``previous_cell`` and ``next_cell`` the truck stopped in."""
    stop_cells = stops.select(
        *_STOP_KEY, cell_id(*map_cell(point("start_"), CELLS_PER_DEGREE)).alias("cell")
    )
    sequence = with_neighbours(
        stop_cells,
        ["truck_id"],
        "start_ts",
        ["cell"],
        TimeSlicing.even(stops.sparkSession),
    )
    return sequence.select(*_STOP_KEY, "previous_cell", "cell", "next_cell")


@dataclass(frozen=True)
class NextStopModel:
    """An ensemble of per-truck and fleet-wide Markov models.

    Each context votes for its most frequent next cell, weighted by the smoothed transition probability.
    """

    votes: list[DataFrame]

    @classmethod
    def fit(cls, sequence: DataFrame) -> NextStopModel:
        """Fit one vote table per context on the output of :func:`build_stop_sequence`."""
        transitions = materialize(sequence.filter(col("next_cell").isNotNull()))
        probability = col("n") / (col("n_moves") + SMOOTHING_PSEUDOCOUNT)
        vote = struct(
            probability.alias("weight"), col("next_cell").alias("cell")
        ).alias("vote")
        votes = []
        for context in CONTEXTS:
            counts = transitions.groupBy(*context, "next_cell").agg(
                count("*").alias("n"), F.max("start_ts").alias("latest")
            )
            most_frequent = max_row_per_key(
                counts, context, ["n", "latest"], F.sum("n").alias("n_moves")
            )
            votes.append(materialize(most_frequent.select(*context, vote)))
        return cls(votes)

    def predict(self, sequence: DataFrame) -> DataFrame:
        """Add ``predicted_cell``, falling back to the current cell if both the truck and the cell are unseen."""
        with_votes = sequence.withColumn(
            "votes", array(struct(lit(0.0).alias("weight"), "cell"))
        )
        for context, votes in zip(CONTEXTS, self.votes):
            joined = join_lookup(with_votes, votes, context, _STOP_KEY)
            with_votes = joined.withColumn(
                "votes", array_append("votes", col("vote"))
            ).drop("vote")

        def sum_cell_votes(vote: Column) -> Column:
            cell_votes = F.filter("votes", lambda other: other["cell"] == vote["cell"])
            return vote.withField(
                "weight",
                aggregate(cell_votes["weight"], lit(0.0), lambda acc, x: acc + x),
            )

        predicted_cell = array_max(transform("votes", sum_cell_votes))["cell"]
        return with_votes.select(
            *sequence.columns, predicted_cell.alias("predicted_cell")
        )


def backtest_next_stops(pings: DataFrame) -> DataFrame:
    """Return actual and predicted next cells for the last two days' stops, training on the earlier pings."""
    cutoff = get_holdout_cutoff(pings)
    stops = materialize(flag_stops_known_before(pings, cutoff))
    model = NextStopModel.fit(build_stop_sequence(stops.filter("known")))
    holdout = build_stop_sequence(stops).filter(
        (col("start_ts") >= cutoff) & col("next_cell").isNotNull()
    )
    return model.predict(materialize(holdout)).select(
        *_STOP_KEY,
        *decode_cell_id(col("next_cell"), "next_"),
        *decode_cell_id(col("predicted_cell"), "predicted_"),
    )
