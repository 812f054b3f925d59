"""Application lifecycle: application-level detail for drill-through from the monthly marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, to_date, when

from hirelens.functions.rules import is_accepted
from hirelens.functions.text import id_or_unknown, label_or_unknown
from hirelens.operators.frames import union_by_name
from hirelens.operators.joins import lookup_join
from hirelens.sources.entities import deduplicate_by_key, with_facility, with_role
from hirelens.sources.tables import Tables

# Maps each milestone column to the stage whose first entry date it records.
MILESTONE_STAGES = {"screen_date": "Screen", "interview_date": "Interview"}


def application_lifecycle(tables: Tables) -> DataFrame:
    """Return one row per application id with its attribution, requisition attributes and earliest milestone dates.

    Milestones are independent of each other and may be out of order. Each table is deduplicated on
    its join key first, so neither duplicates nor hot keys cause fan-out.
    """
    stage = col("to_stage")
    day = to_date("event_ts")
    events = tables["fact_stage_event"].filter(stage.isin(*MILESTONE_STAGES.values()))
    dates = union_by_name(
        events.select(
            "application_id",
            *(
                when(stage == s, day).alias(name)
                for name, s in MILESTONE_STAGES.items()
            ),
        ),
        tables["fact_offer"].select(
            "application_id",
            "offer_date",
            when(is_accepted(), col("offer_date")).alias("accepted_offer_date"),
        ),
        tables["fact_hire_hris"].select(
            "application_id", "start_date", "termination_date"
        ),
    )
    milestones = deduplicate_by_key("application_id", dates)
    applications = deduplicate_by_key(
        "application_id", tables["fact_application"]
    ).join(milestones, "application_id", "left")

    req_keys = deduplicate_by_key(
        "req_id", tables["fact_requisition"].select("req_id", "facility_id", "role_id")
    )
    requisitions = with_role(
        with_facility(req_keys, tables["dim_facility"]), tables["dim_role"]
    )
    return lookup_join(
        applications, requisitions.select("req_id", "region", "specialty"), "req_id"
    ).select(
        "application_id",
        "candidate_id",
        "req_id",
        *map(id_or_unknown, ("source_id", "campaign_id")),
        *map(label_or_unknown, ("region", "specialty")),
        "apply_date",
        *milestones.columns[1:],
        datediff("offer_date", "apply_date").alias("days_to_offer"),
        datediff("start_date", "apply_date").alias("days_to_start"),
    )
