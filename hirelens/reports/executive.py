"""Executive reports: the monthly KPI scorecard and the quarterly review by region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from hirelens.functions.conditions import all_not_null
from hirelens.functions.dates import MONTH, in_month, month_end_of, quarter_of
from hirelens.functions.numbers import or_zero, safe_divide, total
from hirelens.functions.rules import (
    SNAPSHOT_DATE,
    days_to_fill,
    is_accepted,
    is_decided,
    is_open_on,
    is_sla_measured,
)
from hirelens.functions.text import label_or_unknown
from hirelens.marts.health import offer_acceptance, sla_compliance
from hirelens.marts.spend import (
    GRAIN,
    attributed_hires,
    cost_per,
    has_attribution_keys,
    spend_monthly,
)
from hirelens.operators.frames import union_by_name, sum_by
from hirelens.operators.joins import lookup_join
from hirelens.reports.time_to_fill import monthly_median
from hirelens.sources.entities import (
    follow,
    deduplicate_by_key,
    with_facility,
    with_source_class,
)
from hirelens.sources.tables import Tables

_KPIS = (
    "open_reqs",
    "median_time_to_fill_days",
    "offer_accept_rate",
    "sla_compliance_rate",
    "cost_per_hire",
    "agency_reliance_percent",
)


def build_scorecard(tables: Tables, month: date = SNAPSHOT_DATE) -> DataFrame:
    """Return one row with the six executive KPIs for the month containing `month`.

    Inputs are filtered to that month before aggregation so scans can skip other data. Only cost per
    hire looks further back, to the latest month with a non-null value.
    """
    month_start = month.replace(day=1)
    month_end = month_end_of(month)
    requisitions = tables["fact_requisition"]
    kpis = union_by_name(
        requisitions.filter(is_open_on(lit(month_end))).agg(
            count("*").alias("open_reqs")
        ),
        monthly_median(requisitions.filter(in_month("close_date", month))),
        offer_acceptance(tables["fact_offer"].filter(in_month("offer_date", month))),
        sla_compliance(
            tables["fact_stage_event"].filter(
                in_month("event_ts", month, "timestamp_ntz")
            )
        ),
        _sourcing_kpis(tables, month_end),
    )
    return kpis.agg(
        lit(month_start).alias(MONTH), *(F.max(name).alias(name) for name in _KPIS)
    )


def _sourcing_kpis(tables: Tables, month_end: date) -> DataFrame:
    """Compute the latest cost per hire and the month's agency reliance, attributing hires only once."""
    started_hires = tables["fact_hire_hris"].filter(col("start_date") <= month_end)
    hires = attributed_hires(started_hires, tables["fact_application"])
    spend = spend_monthly(
        tables["fact_job_board_daily"].filter(col("date") <= month_end)
    )
    hires_and_spend = with_source_class(
        hires.join(spend, list(GRAIN), "full"), tables["dim_source"]
    )
    monthly_totals = hires_and_spend.groupBy(MONTH).agg(
        F.sum("total_spend_usd").alias("total_spend_usd"),
        total(
            "hire_count", has_attribution_keys() & col("daily_rows").isNotNull()
        ).alias("advertised_hires"),
        safe_divide(
            total("hire_count", col("is_agency")) * 100, total("hire_count")
        ).alias("agency_percent"),
    )
    cost_per_hire = cost_per("advertised_hires")
    return monthly_totals.agg(
        max_by(cost_per_hire, when(cost_per_hire.isNotNull(), col(MONTH))).alias(
            "cost_per_hire"
        ),
        F.max(when(in_month(MONTH, month_end), col("agency_percent"))).alias(
            "agency_reliance_percent"
        ),
    )


def quarterly_review(tables: Tables) -> DataFrame:
    """Compute time to fill, offer acceptance and SLA compliance per calendar quarter and facility region.

    Offers and events are pre-aggregated by application and quarter, so a single join looks up the
    region for both. Every source row is counted exactly once.
    """
    quarter_col = "quarter_start_date"
    requisitions = tables["fact_requisition"]
    facilities = tables["dim_facility"]
    closed_reqs = with_facility(
        requisitions.filter(all_not_null("open_date", "close_date")), facilities
    ).select(
        "region",
        quarter_of("close_date").alias(quarter_col),
        lit(1).alias("reqs_closed"),
        days_to_fill().alias("days_to_fill"),
    )
    decided_offers = tables["fact_offer"].filter(
        col("offer_date").isNotNull() & is_decided()
    )
    offer_metrics = decided_offers.select(
        "application_id",
        quarter_of("offer_date").alias(quarter_col),
        lit(1).alias("offers_decided"),
        is_accepted().cast("int").alias("offers_accepted"),
    )
    sla_events = tables["fact_stage_event"].filter(is_sla_measured())
    sla_metrics = sla_events.select(
        "application_id",
        quarter_of("event_ts").alias(quarter_col),
        lit(1).alias("sla_events"),
        col("sla_met_flag").cast("int").alias("sla_met"),
    )

    application_keys = deduplicate_by_key(
        "application_id", tables["fact_application"].select("application_id", "req_id")
    )
    region_lookup = with_facility(
        follow(application_keys, "req_id", requisitions, "facility_id"), facilities
    )
    application_metrics = sum_by(
        union_by_name(offer_metrics, sla_metrics), "application_id", quarter_col
    )
    metrics_with_region = lookup_join(
        application_metrics,
        region_lookup.select("application_id", "region"),
        "application_id",
    )
    all_metrics = union_by_name(
        closed_reqs, metrics_with_region.drop("application_id")
    ).withColumn("region", label_or_unknown("region"))
    return sum_by(all_metrics, quarter_col, "region").select(
        quarter_col,
        "region",
        or_zero("reqs_closed"),
        safe_divide("days_to_fill", "reqs_closed").alias("avg_time_to_fill_days"),
        or_zero("offers_decided"),
        safe_divide("offers_accepted", "offers_decided").alias("offer_accept_rate"),
        or_zero("sla_events"),
        safe_divide("sla_met", "sla_events").alias("sla_compliance_rate"),
    )
