"""Serve the dashboard and other reports from the published marts, without reading raw tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    last_day,
    least,
    lit,
    when,
)

from hirelens.errors import InputError
from hirelens.functions.dates import MONTH, month_end_of
from hirelens.functions.numbers import safe_divide, total
from hirelens.functions.rules import SNAPSHOT_DATE
from hirelens.marts import capacity, health, quality, spend
from hirelens.operators.frames import struct_array, union_by_name, sum_by
from hirelens.profiling.volumes import row_counts
from hirelens.reports import backlog, retention, sourcing, workload
from hirelens.sources.entities import source_class
from hirelens.warehouse import specs
from hirelens.warehouse.constraints import CREATED_TS, TableSpec, conform_to_spec
from hirelens.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def _mart_property(spec: TableSpec) -> property:
    return property(lambda marts: marts.read(spec), doc=f"The rows of {spec.name}.")


@dataclass(frozen=True)
class StoredMarts:
    """Read access to the latest published version of each mart in a warehouse."""

    warehouse: Warehouse

    health = _mart_property(specs.ENTERPRISE_HEALTH)
    risk = _mart_property(specs.STAFFING_RISK)
    spend = _mart_property(specs.SPEND_EFFECTIVENESS)
    quality = _mart_property(specs.QUALITY_STABILITY)
    reasons = _mart_property(specs.OFFER_DECLINE_REASONS)
    capacity = _mart_property(specs.RECRUITER_CAPACITY)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a mart without its load timestamp. Raise an error naming the mart if it was never published."""
        return self.warehouse.table(spec.name).read().drop(CREATED_TS)


@dataclass(frozen=True)
class DashboardPage:
    """A dashboard page definition: its mart, slicers and metrics (aggregate expressions evaluated per slice)."""

    name: str
    mart: TableSpec
    slicers: Mapping[str, Column]
    metrics: Mapping[str, Column]

    def figures(self, df: DataFrame) -> DataFrame:
        """Aggregate the mart data in `df` to one row per metric, month and slice, including the overall total."""
        slicers = {"all": "ALL", **self.slicers}
        slices = struct_array(
            {"slice_type": kind, "slice_id": value} for kind, value in slicers.items()
        )
        metric_structs = struct_array(
            {"metric": name, "value": value.cast("double")}
            for name, value in self.metrics.items()
        )
        aggregates = (
            df.select("*", inline(slices))
            .groupBy(MONTH, *sourcing.SLICE_KEYS)
            .agg(metric_structs.alias("values"))
        )
        unpivoted = aggregates.select(
            lit(self.name).alias("page"), MONTH, *sourcing.SLICE_KEYS, inline("values")
        )
        return unpivoted.select("page", "metric", MONTH, *sourcing.SLICE_KEYS, "value")


def get_dashboard_pages() -> list[DashboardPage]:
    """Return the five dashboard pages. Rates are computed from slice totals, never averaged across rows."""

    def ratio(numerator: Column, denominator: Column) -> Column:
        return when(denominator > 0, safe_divide(numerator, denominator))

    total_spend = F.sum("total_spend_usd")
    total_hires = F.sum("hires")
    source_cols = source_class()
    over_capacity_count = count_if("is_over_capacity")
    return [
        DashboardPage(
            "health",
            specs.ENTERPRISE_HEALTH,
            {},
            {kpi: F.max(kpi) for kpi in health.KPIS},
        ),
        DashboardPage(
            "risk",
            specs.STAFFING_RISK,
            {"region": col("region"), "specialty": col("specialty")},
            {
                "open_reqs": F.sum("open_reqs"),
                "at_risk_rate": ratio(F.sum("at_risk_reqs"), F.sum("open_reqs")),
            },
        ),
        DashboardPage(
            "spend",
            specs.SPEND_EFFECTIVENESS,
            {"source": col("source_id"), "campaign": col("campaign_id")},
            {
                "total_spend_usd": total_spend,
                "cost_per_application": ratio(total_spend, F.sum("total_applications")),
                "cost_per_hire": ratio(total_spend, F.sum("total_hires")),
            },
        ),
        DashboardPage(
            "quality",
            specs.QUALITY_STABILITY,
            {"paid": source_cols["paid_status"]},
            {
                "hires": total_hires,
                "early_attrition_rate_90d": ratio(
                    F.sum("early_attrition_hires_90d"), total_hires
                ),
                "offer_decline_rate": ratio(F.sum("declined_offers"), F.sum("offers")),
                "agency_reliance_percent": ratio(
                    total("hires", source_cols["is_agency"]) * 100, total_hires
                ),
            },
        ),
        DashboardPage(
            "capacity",
            specs.RECRUITER_CAPACITY,
            {},
            {
                "recruiters_over_capacity": over_capacity_count,
                "percent_over_capacity": ratio(
                    over_capacity_count * 100, count(capacity.CAPACITY_TARGET_COLUMN)
                ),
            },
        ),
    ]


def build_dashboard(warehouse: Warehouse, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    """Compute all page metrics through the month of `as_of`. A missing mart logs a warning and yields no rows."""

    def read_mart_or_empty(spec: TableSpec) -> DataFrame:
        if warehouse.table(spec.name).current() is None:
            log.warning(
                "%s has not been published in %s; its page is empty",
                spec.name,
                warehouse.location.uri,
            )
            return conform_to_spec(warehouse.spark.range(0), spec)
        return StoredMarts(warehouse).read(spec).filter(col(MONTH) <= as_of)

    return union_by_name(
        *(page.figures(read_mart_or_empty(page.mart)) for page in get_dashboard_pages())
    )


def _build_heatmap(marts: StoredMarts, as_of: date) -> DataFrame:
    # The backlog is constant after the last open or close date. Only the capacity mart is guaranteed to have that month.
    month = least(lit(as_of.replace(day=1)), marts.capacity.agg(F.max(MONTH)).scalar())
    return backlog.heatmap_from_aggregates(marts.risk.filter(col(MONTH) == month))


def _quality_with_source_class(marts: StoredMarts) -> DataFrame:
    return marts.quality.withColumns(source_class())


def _select_positive_counts(
    df: DataFrame, count_col: str, *other_cols: str, by: tuple[str, ...] = (MONTH,)
) -> DataFrame:
    return df.filter(col(count_col) > 0).select(*by, count_col, *other_cols)


# Reports that can be served from the marts. Each takes the stored marts and the snapshot end date.
REPORTS: dict[str, Callable[[StoredMarts, date], DataFrame]] = {
    "mart_row_counts": lambda marts, _: row_counts(
        {spec.name: marts.read(spec) for spec in specs.MARTS}
    ),
    "month_spine": lambda marts, _: marts.health.select(
        MONTH, last_day(MONTH).alias("month_end_date")
    ),
    "enterprise_health_latest": lambda marts, _: health.latest_months(marts.health),
    "time_to_fill": lambda marts, _: _select_positive_counts(
        marts.health, "reqs_closed_in_month", "avg_time_to_fill_days"
    ),
    "offer_acceptance": lambda marts, _: _select_positive_counts(
        marts.health, *health.OFFER_COUNTS, "offer_accept_rate"
    ),
    "sla_compliance": lambda marts, _: _select_positive_counts(
        marts.health, *health.SLA_COUNTS, "sla_compliance_rate"
    ),
    "open_at_month_end": lambda marts, _: sum_by(
        marts.capacity.select(MONTH, "open_reqs_month_end"), MONTH
    ),
    "backlog_heatmap": _build_heatmap,
    "backlog_year_over_year": lambda marts, _: backlog.year_over_year_from_aggregates(
        marts.risk
    ),
    "hard_to_fill_concentration": lambda marts, _: backlog.hard_to_fill_from_aggregates(
        marts.risk
    ),
    "spend_top": lambda marts, _: spend.get_top_spend(marts.spend),
    "spend_trends": lambda marts, _: sourcing.spend_trends(marts.spend),
    "latest_cost_per_hire": lambda marts, as_of: sourcing.latest_cost_per_hire_from_aggregates(
        marts.spend.filter(col(MONTH) <= as_of)
    ),
    "agency_reliance": lambda marts, _: sourcing.agency_reliance_from_aggregates(
        _quality_with_source_class(marts).filter(col("hires") > 0)
    ),
    "stability_by_segment": lambda marts, _: retention.segment_rates(
        _quality_with_source_class(marts)
    ),
    "month_source_spine": lambda marts, _: marts.quality.select(*quality.GRAIN),
    "hire_stability": lambda marts, _: _select_positive_counts(
        marts.quality,
        "hires",
        "early_attrition_hires_90d",
        "avg_performance_rating_6mo",
        by=quality.GRAIN,
    ),
    "offer_declines": lambda marts, _: _select_positive_counts(
        marts.quality, "offers", "declined_offers", by=quality.GRAIN
    ),
    "quality_top": lambda marts, _: quality.top_quality_rows(marts.quality),
    "decline_reasons_top": lambda marts, _: quality.top_decline_reasons(marts.reasons),
    "decline_reason_ranking": lambda marts, _: retention.decline_reason_ranking(
        marts.reasons
    ),
    "over_capacity_summary": lambda marts, _: workload.over_capacity_summary(
        marts.capacity
    ),
    "over_capacity_streaks": lambda marts, _: workload.over_capacity_streaks(
        marts.capacity
    ),
    "top_recruiter_workloads": lambda marts, _: capacity.top_workloads(marts.capacity),
    "workload_month_over_month": lambda marts, _: workload.month_over_month(
        marts.capacity
    ),
    "workload_pareto": lambda marts, _: workload.backlog_concentration(marts.capacity),
}


def serve_report(
    warehouse: Warehouse, report: str | None = None, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the dashboard, or a report from `REPORTS` matching its raw-table query, as of month end."""
    if report is None:
        return build_dashboard(warehouse, as_of)
    if report not in REPORTS:
        raise InputError(
            f"the marts cannot answer {report}; they can answer {', '.join(sorted(REPORTS))}"
        )
    return REPORTS[report](StoredMarts(warehouse), month_end_of(as_of))
