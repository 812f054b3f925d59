"""Staffing risk mart: month-end backlog size and age by region and specialty."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelens.dimensions.labels import REGION, SPECIALTY
from hirelens.functions.dates import MONTH
from hirelens.functions.numbers import safe_divide
from hirelens.functions.rules import RISK_THRESHOLD_DAYS
from hirelens.marts.backlog import backlog, requisition_calendar
from hirelens.sources.entities import with_facility, with_role


def staffing_risk(
    requisitions: DataFrame,
    facilities: DataFrame,
    roles: DataFrame,
    dim_region: DataFrame,
    dim_specialty: DataFrame,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Return one row per month, region and specialty with open requisitions.

    A requisition is at risk once it has been open for more than `threshold_days`. Region comes
    from the facility and specialty from the role. Missing values map to the Unknown dimension
    member, so monthly totals match the enterprise backlog.
    """
    monthly_backlog = backlog(
        with_role(with_facility(requisitions, facilities), roles),
        requisition_calendar(requisitions),
        ["region", "specialty"],
        older_than={"at_risk_reqs": threshold_days},
        subsets={
            "rural_open_reqs": col("is_rural"),
            "non_rural_open_reqs": ~col("is_rural"),
            "hard_to_fill_open_reqs": col("is_hard_to_fill"),
        },
    )
    return SPECIALTY.with_key(
        REGION.with_key(monthly_backlog, dim_region), dim_specialty
    ).select(
        MONTH,
        "region",
        "specialty",
        "region_key",
        "specialty_key",
        "open_reqs",
        "at_risk_reqs",
        safe_divide("at_risk_reqs", "open_reqs").alias("at_risk_rate"),
        "avg_age_days",
        "max_age_days",
        "rural_open_reqs",
        "non_rural_open_reqs",
        "hard_to_fill_open_reqs",
    )
