"""Declared schemas of the raw tables.

The source enforces no constraints: any value may be null and any key may be duplicated. Primary
and foreign keys are listed here for auditing and must not be assumed to hold.
"""

from typing import NamedTuple

_FACILITY_COLUMNS = {"facility_id": "string", "region": "string", "is_rural": "boolean"}

# Column names and types of each table.
COLUMNS: dict[str, dict[str, str]] = {
    "dim_source": {
        "source_id": "string",
        "source_type": "string",
        "channel": "string",
        "is_paid": "boolean",
    },
    "dim_role": {
        "role_id": "string",
        "specialty": "string",
        "is_hard_to_fill": "boolean",
    },
    "dim_facility": _FACILITY_COLUMNS,
    "dim_recruiter": {
        "recruiter_id": "string",
        "recruiter_name": "string",
        "level": "string",
        "team_specialty_focus": "string",
        "region": "string",
        "hire_date": "date",
        "capacity_target_open_reqs": "smallint",
    },
    "dim_campaign": {
        "campaign_id": "string",
        "target_specialty": "string",
        "region": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "fact_candidate": {
        "candidate_id": "string",
        "primary_specialty": "string",
        "region": "string",
        "lead_create_date": "date",
    },
    "fact_requisition": {
        "req_id": "string",
        "facility_id": "string",
        "role_id": "string",
        "recruiter_id": "string",
        "status": "string",
        "open_date": "date",
        "close_date": "date",
        "target_start_date": "date",
    },
    "fact_application": {
        "application_id": "string",
        "candidate_id": "string",
        "req_id": "string",
        "source_id": "string",
        "campaign_id": "string",
        "apply_date": "date",
    },
    "fact_offer": {
        "offer_id": "string",
        "application_id": "string",
        "offer_date": "date",
        "proposed_start_date": "date",
        "offer_status": "string",
        "decline_reason": "string",
        "time_to_accept_days": "int",
    },
    "fact_hire_hris": {
        "hire_id": "string",
        "application_id": "string",
        "start_date": "date",
        "termination_date": "date",
        "early_attrition_90d_flag": "boolean",
        "performance_rating_6mo": "decimal(9,4)",
    },
    "fact_stage_event": {
        "stage_event_id": "string",
        "application_id": "string",
        "recruiter_id": "string",
        "event_ts": "timestamp_ntz",
        "from_stage": "string",
        "to_stage": "string",
        "event_type": "string",
        "actor_type": "string",
        "days_in_previous_stage": "int",
        "sla_days_target": "int",
        "sla_met_flag": "boolean",
        "loaded_ts": "timestamp_ntz",
    },
    "fact_job_board_daily": {
        "date": "date",
        "source_id": "string",
        "campaign_id": "string",
        "impressions": "int",
        "clicks": "int",
        "apply_starts": "int",
        "applications_completed": "int",
        "spend_usd": "decimal(18,2)",
    },
    "fact_outreach_event": {
        "outreach_id": "string",
        "candidate_id": "string",
        "recruiter_id": "string",
        "req_id": "string",
        "campaign_id": "string",
        "outreach_ts": "timestamp_ntz",
    },
    # Known source issue: the date dimension contains facility rows, so no calendar logic depends on it.
    "dim_date": _FACILITY_COLUMNS,
}

# Tables that feed no mart and may be missing from a delivery; they are audited when present.
OPTIONAL_TABLES = ("fact_outreach_event", "dim_date")
CORE_TABLES = tuple(name for name in COLUMNS if name not in OPTIONAL_TABLES)

# Expected composite key of the job-board feed; every other table is keyed by its first column.
JOB_BOARD_KEY = ("date", "source_id", "campaign_id")
KEYS = {
    name: next(iter(columns))
    for name, columns in COLUMNS.items()
    if name != "fact_job_board_daily"
}


class Relationship(NamedTuple):
    """A foreign key from a child table to a parent table, with the same column name in both."""

    child: str
    parent: str
    key: str


_PARENT_TABLES = {
    "fact_requisition": ("dim_facility", "dim_role", "dim_recruiter"),
    "fact_application": (
        "fact_candidate",
        "fact_requisition",
        "dim_source",
        "dim_campaign",
    ),
    "fact_offer": ("fact_application",),
    "fact_hire_hris": ("fact_application",),
    "fact_stage_event": ("fact_application", "dim_recruiter"),
    "fact_job_board_daily": ("dim_source", "dim_campaign"),
    "fact_outreach_event": (
        "fact_candidate",
        "dim_recruiter",
        "fact_requisition",
        "dim_campaign",
    ),
}
RELATIONSHIPS = tuple(
    Relationship(child, parent, KEYS[parent])
    for child, parents in _PARENT_TABLES.items()
    for parent in parents
)


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of `table` as a DDL string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in COLUMNS[table].items()
    )
