"""Environment setup."""

from pyspark.sql import DataFrame

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.jobs.roster import seed_roster


def set_up(env: Environment, roster: DataFrame | None = None) -> None:
    """Create the landing folder and the four core tables if they do not exist, and optionally seed the roster.

    Tables are created with their initial schemas; migrations add later columns. Rerunning preserves existing data.
    """
    env.landing.create()
    env.raw.create(schemas.RAW)
    env.history.create(schemas.HISTORY)
    env.roster.create(schemas.ROSTER)
    env.positions.create(schemas.POSITIONS)
    if roster is not None:
        seed_roster(env, roster)
