"""Layer backups taken before an edit and stored as ``<name>_bk``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapseam.errors import BackupError
from mapseam.model import BACKUP_SUFFIX
from mapseam.sources.database import Database


def backup_name(name: str) -> str:
    """Return the name of a layer's backup table."""
    return name + BACKUP_SUFFIX


def backup_copies(
    db: Database, names: Sequence[str], replace: bool = False
) -> dict[str, DataFrame]:
    """Return the backup tables to publish for the given layers, each in its stored format.

    Raises ``BackupError`` if any backup already exists, unless ``replace`` is set.
    """
    existing_backups = [
        backup_name(name) for name in names if backup_name(name) in db.published
    ]
    if existing_backups and not replace:
        raise BackupError(
            f"backups exist and are not to be replaced: {', '.join(existing_backups)}"
        )
    return {backup_name(name): db.read_stored(name) for name in db.read_all(*names)}


def load_backups(db: Database, names: Sequence[str]) -> dict[str, DataFrame]:
    """Return the tables to publish to restore layers. Fail on any missing or incomplete backup."""
    invalid_backups = [
        backup_name(name) for name in names if not db.is_intact(backup_name(name))
    ]
    if invalid_backups:
        raise BackupError(
            f"backups are missing or incomplete: {', '.join(invalid_backups)}"
        )
    return {name: db.read_stored(backup_name(name)) for name in names}
