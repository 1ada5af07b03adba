"""Versioned schema migrations. They only add nullable columns, so they rewrite no data and are safe to rerun."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from pingtrail.environment import Environment
from pingtrail.schemas import DOUBLE, STRING, TIMESTAMP, columns
from pingtrail.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Migration:
    """Columns to add to one table. The table's schema determines whether the migration has been applied."""

    name: str
    table: Callable[[Environment], Table]
    added: StructType


POSITION_STAMP = Migration(
    "1-position-stamp",
    lambda env: env.positions,
    columns(position_updated_at=TIMESTAMP),
)
TRACKER_FIELDS = Migration(
    "2-tracker-fields", lambda env: env.raw, columns(event_id=STRING, speed_kph=DOUBLE)
)

# Required by the streaming stages. All other migrations are opt-in per environment.
REQUIRED_MIGRATIONS = (POSITION_STAMP,)
ALL = (POSITION_STAMP, TRACKER_FIELDS)
# Kept separate because they change the deduplication key. The history column enables that, so it is added last.
EVENT_IDS = (
    Migration("3-raw-event-id", lambda env: env.raw, columns(event_id=STRING)),
    Migration("4-history-event-id", lambda env: env.history, columns(event_id=STRING)),
)


def migrate(
    env: Environment, migrations: Sequence[Migration] = REQUIRED_MIGRATIONS
) -> dict[str, str]:
    """Apply migrations in order, and report each as ``applied`` or ``already applied``."""
    statuses = {}
    for migration in migrations:
        added = migration.table(env).add_columns(migration.added)
        statuses[migration.name] = "applied" if added else "already applied"
        logger.info(
            "%s: migration %s %s", env.name, migration.name, statuses[migration.name]
        )
    return statuses
