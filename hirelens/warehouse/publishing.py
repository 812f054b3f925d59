"""Write-audit-publish: a load replaces its table only if the staged files satisfy the table spec."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from hirelens.runtime import run_concurrently
from hirelens.warehouse.constraints import (
    CREATED_TS,
    TableSpec,
    conform_to_spec,
    evaluate_constraints,
)
from hirelens.warehouse.store import StoredTable, Version, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """A staged table version and its validation result. A rejected load remains readable through `rows`."""

    table: StoredTable
    version: Version

    @property
    def accepted(self) -> bool:
        """Whether the load passed validation and may replace the table."""
        return self.version.visible

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.version.notes["row_count"]

    @property
    def refusals(self) -> list[str]:
        """The reasons the load was rejected; empty if it was accepted."""
        return self.version.notes["refusals"]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, without the load timestamp column."""
        return self.table.rows_of(self.version).drop(CREATED_TS)

    def refused(self, *reasons: str) -> "Load":
        """Return a copy with `reasons` appended, marked as rejected if it has any rejection reasons."""
        metadata = self.version.notes | {"refusals": [*self.refusals, *reasons]}
        return Load(
            self.table,
            replace(self.version, notes=metadata, visible=not metadata["refusals"]),
        )

    def commit(self) -> "Load":
        """Record the validation result in the commit log. Only an accepted load becomes visible to readers."""
        self.table.commit(self.version)
        if self.accepted:
            log.info("published %d rows to %s", self.row_count, self.table.location.uri)
        else:
            log.warning(
                "refused the load of %s: %s",
                self.table.location.uri,
                "; ".join(self.refusals),
            )
        return self


def stage_load(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    created_ts: datetime | None = None,
    **metadata,
) -> Load:
    """Conform and stage `df` without publishing it, then validate the staged files against `spec`.

    The DataFrame is evaluated once, and validation runs on exactly the data readers would see.
    The load timestamp defaults to the current UTC time.
    """
    table = warehouse.table(spec.name)
    staged = table.stage(conform_to_spec(df, spec, created_ts or datetime.now(UTC)))
    (result,) = evaluate_constraints(table.rows_of(staged), spec).collect()
    load = Load(
        table,
        replace(
            staged, notes=metadata | {"row_count": result.row_count, "refusals": []}
        ),
    )
    failed_checks = [check for check in result.checks if check.bad_rows]
    return load.refused(
        *(f"{c.bad_rows} rows break {c.rule} on {c.column_name}" for c in failed_checks)
    )


def publish(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> Load:
    """Overwrite the table with `df` if it satisfies `spec`; otherwise keep the last published version."""
    return stage_load(warehouse, spec, df).commit()


def save_reports(
    warehouse: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Compute and write the reports concurrently, and return the stored DataFrames by name."""
    saved_dfs = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.report(name).replace(reports[name]),
        reports,
    )
    return dict(zip(reports, saved_dfs, strict=True))
