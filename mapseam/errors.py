"""Exceptions that jobs raise before modifying any data."""


class MapseamError(Exception):
    """Base class for user-correctable errors."""


class LayerError(MapseamError):
    """A table is missing a column, or has the wrong geometry type or coordinate system."""


class BackupError(MapseamError):
    """A conflicting backup already exists, or a required backup is missing or incomplete."""


class StorageError(MapseamError):
    """No safe write location is available, or a write conflicts with another writer."""


class SnapConvergenceError(MapseamError):
    """Iterative snapping cannot converge because the same vertices keep oscillating."""
