"""Reports on requisition backlog, aging and facility vacancy periods."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, datediff, least, lit, when

from hirelens.functions.conditions import is_valid_period
from hirelens.functions.dates import MONTH
from hirelens.functions.numbers import safe_divide, total
from hirelens.functions.rules import RISK_THRESHOLD_DAYS, SNAPSHOT_DATE, is_open_on
from hirelens.functions.text import UNKNOWN_LABEL
from hirelens.marts.backlog import backlog, requisition_calendar
from hirelens.operators.frames import sum_by
from hirelens.operators.intervals import DAYS, to_change_events
from hirelens.operators.trends import lag_months
from hirelens.sources.entities import with_facility, with_role

# Maps each heatmap column name to its operating region label.
OPERATING_REGIONS = {
    "northmarch": "NORTHMARCH",
    "lakereach": "LAKEREACH",
    "pinecoast": "PINECOAST",
    "redmesa": "REDMESA",
    "midvale": "MIDVALE",
    "rio_claro": "RÍO CLARO",
}

_SEGMENT_KEYS = ("region", "specialty")


def build_heatmap(
    requisitions: DataFrame,
    facilities: DataFrame,
    roles: DataFrame,
    as_of: date = SNAPSHOT_DATE,
    regions: Mapping[str, str] = OPERATING_REGIONS,
) -> DataFrame:
    """Count the requisitions open on `as_of`, with a row per specialty and a column per region."""
    enriched_df = with_role(
        with_facility(requisitions.filter(is_open_on(lit(as_of))), facilities), roles
    )
    return heatmap_from_aggregates(enriched_df.withColumn("open_reqs", lit(1)), regions)


def heatmap_from_aggregates(
    backlog_df: DataFrame, regions: Mapping[str, str] = OPERATING_REGIONS
) -> DataFrame:
    """Build the heatmap from rows with `region`, `specialty` and `open_reqs`, such as one month of the risk mart."""
    region = col("region")
    return backlog_df.groupBy("specialty").agg(
        *(
            total("open_reqs", region == name).alias(column)
            for column, name in regions.items()
        ),
        total("open_reqs", ~region.isin(*regions.values(), UNKNOWN_LABEL)).alias(
            "other_regions"
        ),
        total("open_reqs", region == UNKNOWN_LABEL).alias("unknown_region"),
        total("open_reqs").alias("total_open_reqs"),
    )


def rural_comparison(
    requisitions: DataFrame,
    facilities: DataFrame,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Compare month-end backlog and aging across rural, non-rural and unknown sites."""
    is_rural = col("is_rural")
    site_type = (
        when(is_rural, "rural").when(~is_rural, "non_rural").otherwise("unknown")
    )
    enriched_df = with_facility(requisitions, facilities).withColumn(
        "site_type", site_type
    )
    thresholds = {"at_risk_reqs": threshold_days}
    return backlog(
        enriched_df,
        requisition_calendar(requisitions),
        ["site_type"],
        older_than=thresholds,
    ).select(
        MONTH,
        "site_type",
        "open_reqs",
        "at_risk_reqs",
        safe_divide("at_risk_reqs", "open_reqs").alias("at_risk_rate"),
        "avg_age_days",
    )


def hard_to_fill_concentration(requisitions: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the hard-to-fill backlog per month and specialty, with its share of the specialty and monthly totals."""
    subsets = {"hard_to_fill_open_reqs": col("is_hard_to_fill")}
    calendar = requisition_calendar(requisitions)
    return hard_to_fill_from_aggregates(
        backlog(
            with_role(requisitions, roles), calendar, ["specialty"], subsets=subsets
        )
    )


def hard_to_fill_from_aggregates(backlog_df: DataFrame) -> DataFrame:
    """Compute `hard_to_fill_concentration` from backlog at month and specialty grain or finer, as in the risk mart."""
    hard_to_fill_col = "hard_to_fill_open_reqs"
    # Window partitions stay small: one row per specialty in the role dimension, regardless of fact volume.
    return sum_by(
        backlog_df.select(MONTH, "specialty", "open_reqs", hard_to_fill_col),
        MONTH,
        "specialty",
    ).select(
        MONTH,
        "specialty",
        "open_reqs",
        hard_to_fill_col,
        safe_divide(hard_to_fill_col, "open_reqs").alias("share_of_specialty"),
        safe_divide(
            hard_to_fill_col, F.sum(hard_to_fill_col).over(Window.partitionBy(MONTH))
        ).alias("share_of_month"),
    )


def year_over_year(
    requisitions: DataFrame, facilities: DataFrame, roles: DataFrame
) -> DataFrame:
    """Compare backlog per region and specialty with the same month of the prior year, where available."""
    enriched_df = with_role(with_facility(requisitions, facilities), roles)
    return year_over_year_from_aggregates(
        backlog(enriched_df, requisition_calendar(requisitions), _SEGMENT_KEYS)
    )


def year_over_year_from_aggregates(backlog_df: DataFrame) -> DataFrame:
    """Compute `year_over_year` from backlog at month, region and specialty grain, as in the risk mart."""
    prior_year_reqs = lag_months("open_reqs", 12, _SEGMENT_KEYS)
    yoy_change = col("open_reqs") - prior_year_reqs
    return backlog_df.select(
        MONTH,
        *_SEGMENT_KEYS,
        "open_reqs",
        prior_year_reqs.alias("prior_year_open_reqs"),
        yoy_change.alias("yoy_change"),
        safe_divide(yoy_change, prior_year_reqs).alias("yoy_rate"),
    )


def flow_and_aging(requisitions: DataFrame, roles: DataFrame) -> DataFrame:
    """Return opening backlog, opened and closed counts, and closing backlog by age bucket per month and specialty."""
    valid_df = with_role(
        requisitions.filter(is_valid_period("open_date", "close_date")), roles
    )
    thresholds = {"over_30": 30, "over_60": 60, "over_90": 90}
    backlog_df = backlog(
        valid_df,
        requisition_calendar(requisitions),
        ["specialty"],
        older_than=thresholds,
        dense=True,
    )
    closing_backlog = col("open_reqs")
    return backlog_df.select(
        MONTH,
        "specialty",
        (closing_backlog - col("opened") + col("closed")).alias("opening_backlog"),
        "opened",
        "closed",
        closing_backlog.alias("closing_backlog"),
        (closing_backlog - col("over_30")).alias("age_0_30"),
        (col("over_30") - col("over_60")).alias("age_31_60"),
        (col("over_60") - col("over_90")).alias("age_61_90"),
        col("over_90").alias("age_over_90"),
    )


def daily_snapshot(
    requisitions: DataFrame,
    facilities: DataFrame,
    roles: DataFrame,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Count open and at-risk requisitions per day, region and specialty, omitting groups with none open."""
    enriched_df = with_role(with_facility(requisitions, facilities), roles)
    calendar = requisition_calendar(requisitions, DAYS)
    backlog_df = backlog(
        enriched_df,
        calendar,
        _SEGMENT_KEYS,
        older_than={"at_risk_reqs": threshold_days},
    )
    return backlog_df.select(DAYS.column, *_SEGMENT_KEYS, "open_reqs", "at_risk_reqs")


def vacancy_spells(requisitions: DataFrame, as_of: date = SNAPSHOT_DATE) -> DataFrame:
    """Return the continuous periods, up to `as_of`, in which a facility had at least one open requisition.

    Opens and closes are aggregated to a net daily change first, so each facility's window partition has at
    most one row per day, and a requisition that opens on the day another closes extends the period.
    """
    capped_df = requisitions.withColumn(
        "end", least("close_date", lit(as_of + timedelta(days=1)))
    )
    valid_df = capped_df.filter(
        col("facility_id").isNotNull() & (col("open_date") < col("end"))
    )
    per_day = to_change_events(valid_df, "open_date", "end", ["facility_id"]).groupBy(
        "facility_id", "day"
    )
    daily_changes = per_day.agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
    )

    window = Window.partitionBy("facility_id").orderBy("day")
    running_totals = daily_changes.withColumn("open_reqs", F.sum("change").over(window))
    is_period_start = col("open_reqs") == col("change")
    periods_df = running_totals.withColumn(
        "first_day", F.max(when(is_period_start, col("day"))).over(window)
    )
    return periods_df.groupBy("facility_id", "first_day").agg(
        date_sub(F.max("day"), 1).alias("last_day"),
        datediff(F.max("day"), "first_day").alias("spell_days"),
        F.sum("opened").alias("reqs"),
        F.max("open_reqs").alias("peak_open_reqs"),
    )
