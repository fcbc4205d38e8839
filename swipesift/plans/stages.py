"""Pipeline stages whose saved output is reused while their dependencies are unchanged."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from swipesift.sources import files
from swipesift.sources.scratch import short_lived_scratch

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_finished.json"


@dataclass(frozen=True)
class StageResult:
    """The output directory and reported row counts of a completed stage."""

    name: str
    folder: str
    counts: dict[str, Any]
    reused: bool

    @property
    def table(self) -> str:
        """Path of the stage's output table, if it writes one. The table is named after the stage."""
        return f"{self.folder}/{self.name}"


def _serialise_dependencies(dependencies: dict[str, Any]) -> str:
    return json.dumps(dependencies, sort_keys=True, default=asdict)


def _attempts_dir(work_dir: str, name: str, dependencies: dict[str, Any]) -> str:
    return f"{work_dir}/{name}/{hashlib.sha256(_serialise_dependencies(dependencies).encode()).hexdigest()[:16]}"


def find_finished_stage(
    spark: SparkSession, work_dir: str, name: str, dependencies: dict[str, Any]
) -> StageResult | None:
    """Return the completed stage that ``run_stage`` would reuse, or ``None``."""
    attempts_dir = _attempts_dir(work_dir, name, dependencies)
    for attempt in files.list_names(spark, attempts_dir):
        stage_dir = f"{attempts_dir}/{attempt}"
        if files.exists(spark, f"{stage_dir}/{_COMPLETION_MARKER}"):
            counts = files.read_json(spark, f"{stage_dir}/{_COMPLETION_MARKER}")[
                "counts"
            ]
            return StageResult(name, stage_dir, counts, reused=True)
    return None


def run_stage(
    spark: SparkSession,
    work_dir: str,
    name: str,
    dependencies: dict[str, Any],
    build: Callable[[str], dict[str, Any]],
) -> StageResult:
    """Reuse a completed stage, or call ``build`` to populate a new directory and return counts.

    ``dependencies`` lists everything that affects the output: settings, input fingerprints and
    upstream stage directories. The completion marker is written last, and each attempt has its
    own directory, so partial output is never read and no cleanup is needed.
    """
    if stage := find_finished_stage(spark, work_dir, name, dependencies):
        log.info("stage %s is up to date in %s", name, stage.folder)
        return stage

    stage_dir = (
        f"{_attempts_dir(work_dir, name, dependencies)}/{files.generate_unique_name()}"
    )
    with short_lived_scratch(spark):
        counts = build(stage_dir)
    marker = {
        "stage": name,
        "made_from": json.loads(_serialise_dependencies(dependencies)),
        "counts": counts,
    }
    files.write_record(spark, f"{stage_dir}/{_COMPLETION_MARKER}", marker)
    log.info("stage %s finished in %s: %s", name, stage_dir, counts)
    return StageResult(name, stage_dir, counts, reused=False)
