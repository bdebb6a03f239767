"""Fault injection helpers that crash jobs just before or after a commit."""

from contextlib import contextmanager
from unittest.mock import patch

from mapseam.sources import files
from mapseam.sources.scratch import get_checkpoint_folder


class SimulatedCrash(Exception):
    """Raised to simulate a killed application."""


@contextmanager
def _stop_at_commit(number, committed):
    original_create_text = files.create_text

    def create_text_with_fault(spark, location, text):
        is_target_commit = location.endswith(f"{number:012d}.json")
        if committed or not is_target_commit:
            original_create_text(spark, location, text)
        if is_target_commit:
            raise SimulatedCrash

    with patch.object(files, "create_text", create_text_with_fault):
        yield


def stop_before_commit(number):
    """Simulate a crash after the given commit's tables are written but before they are committed."""
    return _stop_at_commit(number, committed=False)


def stop_after_commit(number):
    """Simulate a crash immediately after the given commit succeeds."""
    return _stop_at_commit(number, committed=True)


def list_scratch_folders(spark):
    """List this application's intermediate tables in the shared checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    prefixes = (f"mapseam-scratch-{app_id}-", f"mapseam-staged-{app_id}-")
    return {
        name
        for name in files.list_folder(spark, get_checkpoint_folder(spark))
        if name.startswith(prefixes)
    }
