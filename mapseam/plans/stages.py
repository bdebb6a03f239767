"""Checkpointed stage execution, so that jobs can be interrupted at any point and resumed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from mapseam.frames import run_concurrently
from mapseam.sources.database import Database, Outputs
from mapseam.sources.scratch import scratch_scope

_PROGRESS_KEY_PREFIX = "job "


def run_stages(
    db: Database, job_name: str, stages: Mapping[str, Callable[[], Outputs]]
) -> None:
    """Run and publish each stage in order, skipping those completed by an interrupted run.

    A stage's outputs and progress marker are committed atomically. A stage named 'backup'
    does not modify the next stage's inputs, so it is written concurrently with that stage.
    """
    names = list(stages)

    def publish(index: int, outputs: Outputs) -> None:
        db.publish(
            outputs,
            {
                _PROGRESS_KEY_PREFIX
                + job_name: names[: index + 1] if names[index + 1 :] else None
            },
        )

    pending_writes = []
    for index in range(
        len(db.progress.get(_PROGRESS_KEY_PREFIX + job_name, [])), len(names)
    ):
        stage_fn = stages[names[index]]
        if names[index] == "backup":
            pending_writes = [partial(publish, index, stage_fn())]
            continue
        with scratch_scope(db.spark):
            publish(index, run_concurrently(db.spark, [*pending_writes, stage_fn])[-1])
        pending_writes = []


def build_progress_reset(db: Database) -> dict[str, None]:
    """Return updates that clear job progress markers, so no resumed job skips rolled-back work."""
    return {key: None for key in db.progress if key.startswith(_PROGRESS_KEY_PREFIX)}
