"""Schemas, primary keys and string length limits for the published tables and validated raw loads."""

from pyspark.sql.functions import upper

from hirelens.functions.dates import MONTH
from hirelens.functions.text import UNKNOWN_ID, trim_to_null
from hirelens.sources.schemas import JOB_BOARD_KEY
from hirelens.warehouse.constraints import Field, TableSpec

ID_LENGTH = 50

MONTH_START = Field(MONTH, "date", required=True)
SOURCE_ID = Field(
    "source_id", "string", required=True, max_length=ID_LENGTH, default=UNKNOWN_ID
)
CAMPAIGN_ID = Field(
    "campaign_id", "string", required=True, max_length=ID_LENGTH, default=UNKNOWN_ID
)
IS_UNKNOWN = Field("is_unknown", "boolean", required=True, default=False)
SOURCE_NOTES = Field("source_notes", "string", max_length=255)


def _count_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _label_dimension_spec(dimension: str, name_length: int) -> TableSpec:
    return TableSpec(
        f"dim_{dimension}",
        key=(f"{dimension}_key",),
        fields=(
            Field(f"{dimension}_key", "int", required=True),
            Field(f"{dimension}_name", "string", required=True, max_length=name_length),
            Field(
                f"{dimension}_name_upper",
                "string",
                computed=lambda: upper(f"{dimension}_name"),
            ),
            IS_UNKNOWN,
            SOURCE_NOTES,
        ),
    )


DIM_SPECIALTY = _label_dimension_spec("specialty", name_length=255)
DIM_REGION = _label_dimension_spec("region", name_length=100)

DIM_RECRUITER = TableSpec(
    "dim_recruiter_conformed",
    key=("recruiter_key",),
    fields=(
        Field("recruiter_key", "int", required=True),
        Field("recruiter_id", "string", required=True, max_length=ID_LENGTH),
        Field(
            "recruiter_id_trim", "string", computed=lambda: trim_to_null("recruiter_id")
        ),
        Field("recruiter_name", "string", max_length=200),
        Field("recruiter_region_key", "int"),
        Field("recruiter_level", "string", max_length=50),
        Field("team_specialty_focus", "string", max_length=200),
        Field("hire_date", "date"),
        Field("capacity_target_open_reqs", "smallint"),
        IS_UNKNOWN,
        SOURCE_NOTES,
    ),
)

ENTERPRISE_HEALTH = TableSpec(
    "fact_enterprise_health",
    key=(MONTH,),
    fields=(
        MONTH_START,
        _count_field("open_reqs_month_end"),
        _count_field("reqs_closed_in_month"),
        Field("avg_time_to_fill_days", "decimal(10,2)"),
        _count_field("offers_decided_in_month"),
        _count_field("offers_accepted_in_month"),
        Field("offer_accept_rate", "decimal(10,4)"),
        _count_field("sla_events_in_month"),
        _count_field("sla_met_in_month"),
        Field("sla_compliance_rate", "decimal(10,4)"),
    ),
)

STAFFING_RISK = TableSpec(
    "fact_staffing_risk",
    key=(MONTH, "region", "specialty"),
    fields=(
        MONTH_START,
        Field("region", "string", required=True),
        Field("specialty", "string", required=True),
        Field("region_key", "int", required=True),
        Field("specialty_key", "int", required=True),
        _count_field("open_reqs"),
        _count_field("at_risk_reqs"),
        Field("at_risk_rate", "double"),
        Field("avg_age_days", "double"),
        Field("max_age_days", "int"),
        _count_field("rural_open_reqs"),
        _count_field("non_rural_open_reqs"),
        _count_field("hard_to_fill_open_reqs"),
    ),
)

SPEND_EFFECTIVENESS = TableSpec(
    "fact_spend_effectiveness",
    key=(MONTH, "source_id", "campaign_id"),
    fields=(
        MONTH_START,
        SOURCE_ID,
        CAMPAIGN_ID,
        Field("total_impressions", "bigint"),
        Field("total_clicks", "bigint"),
        Field("total_apply_starts", "bigint"),
        Field("total_applications", "bigint"),
        Field("total_spend_usd", "decimal(18,2)"),
        Field("total_hires", "bigint"),
        Field("total_offers", "bigint"),
        Field("cost_per_application", "decimal(18,2)"),
        Field("cost_per_hire", "decimal(18,2)"),
    ),
)

QUALITY_STABILITY = TableSpec(
    "fact_quality_stability",
    key=(MONTH, "source_id"),
    fields=(
        MONTH_START,
        SOURCE_ID,
        Field("source_type", "string", max_length=100),
        Field("channel", "string", max_length=100),
        Field("is_paid", "boolean"),
        _count_field("hires"),
        _count_field("early_attrition_hires_90d"),
        Field("early_attrition_rate_90d", "decimal(9,4)"),
        _count_field("offers"),
        _count_field("declined_offers"),
        Field("offer_decline_rate", "decimal(9,4)"),
        Field("avg_performance_rating_6mo", "decimal(9,4)"),
    ),
)

OFFER_DECLINE_REASONS = TableSpec(
    "fact_offer_decline_reasons",
    key=(MONTH, "source_id", "decline_reason"),
    fields=(
        MONTH_START,
        SOURCE_ID,
        Field(
            "decline_reason",
            "string",
            required=True,
            max_length=200,
            default=UNKNOWN_ID,
        ),
        _count_field("declined_offers"),
    ),
)

RECRUITER_CAPACITY = TableSpec(
    "fact_recruiter_capacity",
    key=(MONTH, "recruiter_id", "is_unknown"),
    fields=(
        MONTH_START,
        Field("recruiter_id", "string", required=True),
        IS_UNKNOWN,
        _count_field("open_reqs_month_end"),
        Field("capacity_target_open_reqs", "smallint"),
        Field("capacity_gap", "bigint"),
        Field("is_over_capacity", "boolean", required=True),
    ),
)

APPLICATION_LIFECYCLE = TableSpec(
    "fact_application_lifecycle",
    key=("application_id",),
    fields=(
        Field("application_id", "string", required=True),
        *(Field(name, "string") for name in ("candidate_id", "req_id")),
        *(
            Field(name, "string", required=True)
            for name in ("source_id", "campaign_id", "region", "specialty")
        ),
        *(
            Field(f"{milestone}_date", "date")
            for milestone in (
                "apply",
                "screen",
                "interview",
                "offer",
                "accepted_offer",
                "start",
                "termination",
            )
        ),
        Field("days_to_offer", "int"),
        Field("days_to_start", "int"),
    ),
)

MARTS = (
    ENTERPRISE_HEALTH,
    STAFFING_RISK,
    SPEND_EFFECTIVENESS,
    QUALITY_STABILITY,
    OFFER_DECLINE_REASONS,
    RECRUITER_CAPACITY,
)
PUBLISHED = (DIM_SPECIALTY, DIM_REGION, DIM_RECRUITER, *MARTS, APPLICATION_LIFECYCLE)

# Constraints that the raw offer and job board loads would have to satisfy if enforced on write.
OFFER_LOAD = TableSpec(
    "fact_offer",
    key=("offer_id",),
    fields=(
        Field("offer_id", "string", required=True, max_length=ID_LENGTH),
        Field("application_id", "string", required=True),
        Field("offer_date", "date", required=True),
        Field("decline_reason", "string", max_length=200),
    ),
)

JOB_BOARD_LOAD = TableSpec(
    "fact_job_board_daily",
    key=JOB_BOARD_KEY,
    fields=(Field("date", "date", required=True), SOURCE_ID, CAMPAIGN_ID),
)
