"""Full refresh: audit the sources, then rebuild and publish all dimensions and marts."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from hirelens.errors import InputError
from hirelens.functions.rules import RISK_THRESHOLD_DAYS
from hirelens.operators.frames import create_literal_df
from hirelens.plans.builds import (
    DIM_RECRUITER,
    LABEL_DIMENSIONS,
    MARTS,
    Build,
    BuildContext,
)
from hirelens.plans.intake import audit_tables
from hirelens.runtime import MAX_CONCURRENT_ACTIONS, run_concurrently
from hirelens.sources.tables import SourceTables
from hirelens.warehouse.publishing import Load, stage_load
from hirelens.warehouse.store import Warehouse

# Tables within a phase do not depend on each other.
PHASES = (LABEL_DIMENSIONS, (DIM_RECRUITER, *MARTS))

STATUS_REPORT = "refresh_status"


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class RefreshRun:
    """A resumable refresh run, which may take several attempts.

    Each table's commit log entry records the run ID, so publishing a table atomically marks it as
    complete. Retrying with the `run_id` of an interrupted run builds only the remaining tables.
    `with_reports` also saves each table's counts, listings and conformance checks.
    """

    raw: SourceTables
    warehouse: Warehouse
    threshold_days: int = RISK_THRESHOLD_DAYS
    run_id: str = field(default_factory=new_run_id)
    with_reports: bool = False

    def attempt(
        self,
        workers: int = MAX_CONCURRENT_ACTIONS,
        before_publishing: Callable[[str], None] | None = None,
    ) -> dict[str, Load]:
        """Run or resume the refresh, save its status report, and return each table's load, accepted or rejected.

        With one worker, tables are processed strictly in order. The `before_publishing` hook is called with a
        table's name after its rows are staged and validated; if it raises, the attempt is aborted.
        """
        self.raw.verified()
        attempt = self._register_attempt()
        self._audit_once()
        started_at = datetime.now(UTC)
        loads: dict[str, Load] = {}

        def refresh_table(build: Build) -> tuple[str, Load]:
            if (completed_load := self._finished(build)) is not None:
                return build.name, completed_load
            context = BuildContext(
                {dim.name: loads[dim.name].rows for dim in build.uses},
                self.threshold_days,
            )
            df = build.rows(self.raw, context)
            load = stage_load(
                self.warehouse,
                build.spec,
                df,
                started_at,
                run_id=self.run_id,
                attempt=attempt,
            )
            if self.with_reports:
                build.save_reports(self.raw, load.rows, self.warehouse)
            if before_publishing is not None:
                before_publishing(build.name)
            # Surrogate keys from a rejected dimension would reference the wrong members of the published version.
            rejected_dims = [
                dim.name for dim in build.uses if not loads[dim.name].accepted
            ]
            return (
                build.name,
                load.refused(
                    *(f"{name} was refused" for name in rejected_dims)
                ).commit(),
            )

        for phase in PHASES:
            loads.update(
                run_concurrently(self.warehouse.spark, refresh_table, phase, workers)
            )
        self._report(loads)
        return loads

    def _register_attempt(self) -> int:
        """Record this attempt and return its number. Raise `InputError` if the run's settings have changed."""
        attempts_dir = self.warehouse.location / "runs" / self.run_id / "attempts"
        settings = json.dumps(
            {"sources": self.raw.folder.uri, "threshold_days": self.threshold_days}
        )
        previous_attempts = attempts_dir.names()
        if (
            previous_attempts
            and (original_settings := (attempts_dir / previous_attempts[0]).read_text())
            != settings
        ):
            raise InputError(
                f"run {self.run_id} was begun with other settings: {original_settings}"
            )
        (attempts_dir / f"{len(previous_attempts) + 1:04d}.json").create_text(settings)
        return len(previous_attempts) + 1

    def _audit_once(self) -> None:
        marker = self.warehouse.location / "runs" / self.run_id / "audited"
        if not marker.exists():
            audit_tables(self.raw, self.warehouse)
            marker.create_text(datetime.now(UTC).isoformat())

    def _finished(self, build: Build) -> Load | None:
        table = self.warehouse.table(build.name)
        latest = table.current(include_refused=True)
        return (
            Load(table, latest)
            if latest is not None and latest.notes.get("run_id") == self.run_id
            else None
        )

    def _report(self, loads: dict[str, Load]) -> None:
        status_rows = (
            {
                "run_id": self.run_id,
                "table_name": name,
                "row_count": lit(load.row_count).cast("bigint"),
                "is_published": load.accepted,
                "refused_because": "; ".join(load.refusals),
            }
            for name, load in loads.items()
        )
        self.warehouse.report(STATUS_REPORT).replace(
            create_literal_df(self.warehouse.spark, status_rows)
        )
