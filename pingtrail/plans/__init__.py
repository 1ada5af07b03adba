"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Reports read the dataset directly. Jobs that write tables run in a scratch environment seeded
from the dataset, so they can be tried on real data without affecting a deployment.

Where a query can be expressed in SQL, a constant beside it holds the equivalent DuckDB query over the
dataset's tables. The tests check the query's result against this much simpler reference implementation.
"""

# The modules whose public functions are the queries.
TOPICS = (
    "tracking",
    "steps",
    "administration",
    "corrections",
    "monitoring",
    "repairs",
    "live",
    "fleet",
    "tracks",
    "places",
    "sites",
    "learning",
)
