"""Build definitions for the published tables, including their inputs and reports for manual review."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirelens.dimensions import labels, recruiters
from hirelens.dimensions.labels import REGION, SPECIALTY
from hirelens.functions.rules import RISK_THRESHOLD_DAYS
from hirelens.marts import capacity, health, lifecycle, quality, risk, spend
from hirelens.profiling.volumes import row_counts
from hirelens.runtime import run_concurrently
from hirelens.sources.tables import SourceTables
from hirelens.warehouse import specs
from hirelens.warehouse.constraints import TableSpec
from hirelens.warehouse.publishing import Load, stage_load, save_reports
from hirelens.warehouse.store import Warehouse


@dataclass(frozen=True)
class BuildContext:
    """Build inputs other than the raw tables: upstream dimensions and settings."""

    dimensions: Mapping[str, DataFrame]
    threshold_days: int = RISK_THRESHOLD_DAYS


@dataclass(frozen=True)
class Build:
    """A table's spec, the functions that build its rows and reports, and the dimensions it references."""

    spec: TableSpec
    rows: Callable[[SourceTables, BuildContext], DataFrame]
    reports: Callable[[SourceTables, DataFrame], dict[str, DataFrame]]
    uses: tuple["Build", ...] = ()

    @property
    def name(self) -> str:
        """The published table name."""
        return self.spec.name

    def save_reports(
        self, raw: SourceTables, df: DataFrame, warehouse: Warehouse
    ) -> None:
        """Save each report on `df` as `<table>_<report>`."""
        save_reports(
            warehouse,
            {
                f"{self.name}_{name}": report
                for name, report in self.reports(raw, df).items()
            },
        )


DIM_SPECIALTY = Build(
    specs.DIM_SPECIALTY,
    rows=lambda raw, _: SPECIALTY.build(raw),
    reports=lambda _, df: {
        "summary": SPECIALTY.summary(df),
        "listing": labels.list_specialties(df),
    },
)

DIM_REGION = Build(
    specs.DIM_REGION,
    rows=lambda raw, _: REGION.build(raw),
    reports=lambda raw, df: {
        "summary": REGION.summary(df),
        "listing": labels.list_regions(df),
        "gaps": labels.find_unmatched_regions(raw, df),
    },
)

DIM_RECRUITER = Build(
    specs.DIM_RECRUITER,
    uses=(DIM_REGION,),
    rows=lambda raw, context: recruiters.build_conformed_dimension(
        raw.recruiters, context.dimensions[DIM_REGION.name]
    ),
    reports=lambda raw, df: {
        "summary": recruiters.summarize_recruiters(df),
        "listing": recruiters.list_recruiters(df),
        "gaps": recruiters.find_unmatched_recruiter_ids(raw, df),
    },
)

ENTERPRISE_HEALTH = Build(
    specs.ENTERPRISE_HEALTH,
    rows=lambda raw, _: health.enterprise_health(
        raw.requisitions, raw.offers, raw.events
    ),
    reports=lambda _, df: {"latest": health.latest_months(df)},
)

STAFFING_RISK = Build(
    specs.STAFFING_RISK,
    uses=(DIM_SPECIALTY, DIM_REGION),
    rows=lambda raw, context: risk.staffing_risk(
        raw.requisitions,
        raw.facilities,
        raw.roles,
        context.dimensions[DIM_REGION.name],
        context.dimensions[DIM_SPECIALTY.name],
        context.threshold_days,
    ),
    reports=lambda _, df: {},
)

SPEND_EFFECTIVENESS = Build(
    specs.SPEND_EFFECTIVENESS,
    rows=lambda raw, _: spend.spend_effectiveness(
        raw.job_board, raw.applications, raw.offers, raw.hires
    ),
    reports=lambda raw, df: {
        "undated": spend.undated_spend(raw.job_board),
        "row_count": row_counts({specs.SPEND_EFFECTIVENESS.name: df}),
        "top": spend.get_top_spend(df),
    },
)

QUALITY_STABILITY = Build(
    specs.QUALITY_STABILITY,
    rows=lambda raw, _: quality.quality_stability(
        raw.hires, raw.offers, raw.applications, raw.sources
    ),
    reports=lambda _, df: {
        "row_count": row_counts({specs.QUALITY_STABILITY.name: df}),
        "top": quality.top_quality_rows(df),
    },
)

OFFER_DECLINE_REASONS = Build(
    specs.OFFER_DECLINE_REASONS,
    rows=lambda raw, _: quality.offer_decline_reasons(raw.offers, raw.applications),
    reports=lambda _, df: {"top": quality.top_decline_reasons(df)},
)

RECRUITER_CAPACITY = Build(
    specs.RECRUITER_CAPACITY,
    rows=lambda raw, _: capacity.recruiter_capacity(raw.requisitions, raw.recruiters),
    reports=lambda _, df: {
        "row_count": row_counts({specs.RECRUITER_CAPACITY.name: df}),
        "top": capacity.top_workloads(df),
    },
)

# As large as the application table, so it is built on demand rather than on every refresh.
APPLICATION_LIFECYCLE = Build(
    specs.APPLICATION_LIFECYCLE,
    rows=lambda raw, _: lifecycle.application_lifecycle(raw),
    reports=lambda _, df: {
        "row_count": row_counts({specs.APPLICATION_LIFECYCLE.name: df})
    },
)

LABEL_DIMENSIONS = (DIM_SPECIALTY, DIM_REGION)
MARTS = (
    ENTERPRISE_HEALTH,
    STAFFING_RISK,
    SPEND_EFFECTIVENESS,
    QUALITY_STABILITY,
    OFFER_DECLINE_REASONS,
    RECRUITER_CAPACITY,
)


def compute_table(
    build: Build, raw: SourceTables, threshold_days: int = RISK_THRESHOLD_DAYS
) -> DataFrame:
    """Compute a table directly from the raw tables, computing its upstream dimensions first."""
    return build.rows(
        raw, BuildContext(_compute_dimensions(build, raw), threshold_days)
    )


def _compute_dimensions(build: Build, raw: SourceTables) -> dict[str, DataFrame]:
    return dict(
        run_concurrently(
            raw.spark,
            lambda dimension: (dimension.name, compute_table(dimension, raw)),
            build.uses,
        )
    )


def rebuild_table(
    build: Build,
    raw: SourceTables,
    warehouse: Warehouse,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Build and publish one table, save its reports, and return its rows.

    Surrogate keys stay consistent across the warehouse. Missing upstream dimensions are published
    along with the table. A load is rejected if its keys conflict with the stored tables, since only
    a full refresh replaces them together. The rows are returned and the reports saved even for a
    rejected load, so the rejection can be investigated.
    """
    dimensions = _compute_dimensions(build, raw)
    missing_dims = [
        dim for dim in build.uses if warehouse.table(dim.name).current() is None
    ]

    def stage_table(table: Build) -> Load:
        df = (
            build.rows(raw, BuildContext(dimensions, threshold_days))
            if table is build
            else dimensions[table.name]
        )
        return stage_load(warehouse, table.spec, df)

    load, *dim_loads = run_concurrently(raw.spark, stage_table, [build, *missing_dims])
    errors = [
        f"{dim.name} was refused"
        for dim, staged in zip(missing_dims, dim_loads)
        if not staged.commit().accepted
    ]
    for dim in build.uses:
        if dim not in missing_dims and _changes_surrogate_keys(
            warehouse, dim, dimensions[dim.name]
        ):
            errors.append(f"the stored {dim.name} has other keys; run a refresh")
    dependents = [
        other.name for other in (DIM_RECRUITER, *MARTS) if build in other.uses
    ]
    stored_dependents = [
        name for name in dependents if warehouse.table(name).current() is not None
    ]
    if stored_dependents and _changes_surrogate_keys(warehouse, build, load.rows):
        errors += (
            f"the stored {name} holds the present keys; run a refresh"
            for name in stored_dependents
        )

    load.refused(*errors).commit()
    build.save_reports(raw, load.rows, warehouse)
    return load.rows


def _changes_surrogate_keys(
    warehouse: Warehouse, dimension: Build, df: DataFrame
) -> bool:
    """Return whether `df` changes the surrogate key of any member of a stored label dimension.

    The Unknown member is numbered last, so its key changes whenever the member count does.
    """
    table = warehouse.table(dimension.name)
    label_dim = REGION if dimension is DIM_REGION else SPECIALTY
    key_cols = (label_dim.key, label_dim.upper_name, "is_unknown")
    return (
        table.current() is not None
        and not table.read().select(*key_cols).subtract(df.select(*key_cols)).isEmpty()
    )
