"""Run refresh stages in dependency order and checkpoint their completion."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from time import sleep

from pyspark import inheritable_thread_target

from cartmill.errors import BadDataError, SchemaError
from cartmill.storage.folders import Folder

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 5


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline step: it overwrites its own output, so it is safe to rerun."""

    name: str
    run: Callable[[], object]
    needs: Sequence[str] = ()


class Journal:
    """Checkpoint log for a run: one `_runs/<run_id>/<attempt>/<stage>` marker per finished stage."""

    def __init__(self, lake: Folder, run_id: str | None = None):
        self.run_id = run_id or uuid.uuid4().hex
        self.spark = lake.spark
        self._folder = lake / "_runs" / self.run_id

    def finished(self) -> dict[str, int]:
        """Map each finished stage to the attempt that completed it."""
        return {
            stage: int(attempt)
            for attempt in self._folder.names()
            for stage in (self._folder / attempt).names()
        }

    def begin_attempt(self) -> int:
        attempt = len(self._folder.names()) + 1
        (self._folder / str(attempt)).mark("_started")
        return attempt

    def record(self, stage: Stage, attempt: int) -> None:
        (self._folder / str(attempt)).mark(stage.name)


def resolve_dependencies(
    stages: Sequence[Stage], targets: Iterable[str]
) -> list[Stage]:
    """Return the `targets` and their transitive dependencies, in their original order."""
    required_names = set(targets)
    for stage in reversed(stages):
        if stage.name in required_names:
            required_names.update(stage.needs)
    return [stage for stage in stages if stage.name in required_names]


def run_stages(stages: Sequence[Stage], journal: Journal) -> None:
    """Run the stages not yet recorded in the journal. `stages` must be in topological order.

    Independent stages run concurrently on the cluster. If a stage fails permanently, its
    downstream stages are skipped, the others finish, and its error is raised.
    """
    finished = journal.finished()
    pending = [stage for stage in stages if stage.name not in finished]
    if not pending:
        return
    attempt = journal.begin_attempt()
    log.info(
        "run %s, attempt %d: %d stages to go", journal.run_id, attempt, len(pending)
    )

    def run_stage(stage: Stage, dependencies: list[Future]) -> None:
        for dependency in dependencies:
            dependency.result()
        journal.spark.sparkContext.setJobDescription(stage.name)
        _run_with_one_retry(stage)
        journal.record(stage, attempt)
        log.info("run %s, attempt %d: %s finished", journal.run_id, attempt, stage.name)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(pending)) as pool:
        for stage in pending:
            dependencies = [
                futures[name] for name in stage.needs if name not in finished
            ]
            task = inheritable_thread_target(journal.spark)(run_stage)
            futures[stage.name] = pool.submit(task, stage, dependencies)
    for future in futures.values():
        future.result()


def _run_with_one_retry(stage: Stage) -> None:
    try:
        stage.run()
    except (BadDataError, SchemaError):
        # Invalid input is not a transient failure, so retrying would not help.
        raise
    except Exception:
        log.exception(
            "%s failed; trying again in %s seconds", stage.name, RETRY_DELAY_SECONDS
        )
        sleep(RETRY_DELAY_SECONDS)
        stage.run()
