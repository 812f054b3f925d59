"""Reconciliation checks between marts, and a breakdown of source-to-mart discrepancies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import MONEY, total
from hirelens.marts.attribution import build_hire_metrics
from hirelens.marts.spend import (
    GRAIN,
    attributed_hires,
    has_attribution_keys,
    spend_monthly,
)
from hirelens.operators.frames import union_by_name, sum_by

# Each check lists two (table, column) pairs whose monthly totals must match.
CHECKS = {
    "risk_backlog": (
        ("fact_enterprise_health", "open_reqs_month_end"),
        ("fact_staffing_risk", "open_reqs"),
    ),
    "capacity_backlog": (
        ("fact_enterprise_health", "open_reqs_month_end"),
        ("fact_recruiter_capacity", "open_reqs_month_end"),
    ),
    "declines": (
        ("fact_quality_stability", "declined_offers"),
        ("fact_offer_decline_reasons", "declined_offers"),
    ),
    "spend": (
        ("fact_job_board_daily", "spend_usd"),
        ("fact_spend_effectiveness", "total_spend_usd"),
    ),
}


def reconcile_marts(marts: Mapping[str, DataFrame], job_board: DataFrame) -> DataFrame:
    """Return both totals and their difference for each check, for months present on both sides."""
    dated_spend = job_board.filter(col("date").isNotNull()).select(
        month_of("date"), "spend_usd"
    )
    tables = {**marts, "fact_job_board_daily": dated_spend}
    side_totals = [
        tables[table]
        .groupBy(lit(check).alias("check_name"), MONTH)
        .agg(total(column).cast(MONEY).alias(side))
        for check, pair in CHECKS.items()
        for side, (table, column) in zip(
            ("left_total", "right_total"), pair, strict=True
        )
    ]
    grouped = union_by_name(*side_totals).groupBy("check_name", MONTH)
    totals = grouped.agg(
        F.max("left_total").alias("left_total"),
        F.max("right_total").alias("right_total"),
    )
    return totals.dropna().withColumn(
        "difference", (col("left_total") - col("right_total")).cast(MONEY)
    )


def trace_attribution_loss(
    hires: DataFrame, applications: DataFrame, job_board: DataFrame
) -> DataFrame:
    """Reconcile monthly HRIS hire counts with the quality and spend marts.

    Hires without an application are dropped and duplicate applications cause join fan-out, giving
    the quality mart's `attributed_hires`. The spend mart keeps only the `hires_with_spend` subset.
    """
    source_hires = build_hire_metrics(hires).select("application_id", MONTH, "hires")
    application_ids = applications.select("application_id").distinct()
    unlinked = sum_by(source_hires, "application_id", MONTH).join(
        application_ids, "application_id", "left_anti"
    )
    monthly_spend = spend_monthly(job_board).select(*GRAIN, "daily_rows")
    attributed = attributed_hires(hires, applications).join(
        monthly_spend, list(GRAIN), "left"
    )

    has_spend = col("daily_rows").isNotNull()
    by_month = union_by_name(
        source_hires, unlinked.withColumnRenamed("hires", "unlinked"), attributed
    ).groupBy(MONTH)
    return by_month.agg(
        total("hires").alias("source_hires"),
        total("unlinked").alias("unlinked_hires"),
        (total("hire_count") - total("hires") + total("unlinked")).alias(
            "fan_out_hires"
        ),
        total("hire_count").alias("attributed_hires"),
        total("hire_count", ~has_attribution_keys()).alias("untagged_hires"),
        total("hire_count", has_attribution_keys() & has_spend).alias(
            "hires_with_spend"
        ),
        total("hire_count", has_attribution_keys() & ~has_spend).alias(
            "hires_without_spend"
        ),
    )
