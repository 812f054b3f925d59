"""Generate random low-cardinality source data with many ties, duplicates, orphaned keys and boundary values.

All of the data is synthetic, including the misspelled labels and free text.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from hirelens.sources.schemas import COLUMNS
from tests.builders import build_arrow_table, write_sources

ROW_COUNTS = {
    "dim_source": 10,
    "dim_role": 9,
    "dim_facility": 9,
    "dim_recruiter": 14,
    "dim_campaign": 8,
    "fact_candidate": 60,
    "fact_requisition": 220,
    "fact_application": 150,
    "fact_offer": 200,
    "fact_hire_hris": 160,
    "fact_stage_event": 700,
    "fact_job_board_daily": 300,
}

# Number of distinct well-formed values per ID column.
ID_COUNTS = {
    "source_id": 4,
    "campaign_id": 3,
    "role_id": 3,
    "facility_id": 3,
    "recruiter_id": 6,
    "req_id": 200,
}
DEFAULT_ID_COUNT = 70
EDGE_CASE_IDS = ("", "  ", "\t", "UNKNOWN", "Unknown", "ALL", " ID-1", "ID-1 ", "id-1")

REGIONS = (
    *(
        "Northmarch",
        " northmarch ",
        "Nortmarch",
        "Northmarch\t",
        "Midvale",
        "Midvale Region",
        "MIDVAEL",
    ),
    *(
        "Río Claro",
        "río claro",
        "Rio Claro\xa0",
        "Unknown",
        "All",
        "n/a",
        "Region",
        "",
        " ",
    ),
)
SPECIALTIES = (
    "Urology",
    "UROLOGY ",
    "Urolgy",
    "Ear, Nose and Throat",
    "Women's Health",
    "unknown",
    "Émergence",
    "",
)
STAGES = (
    "Applied",
    "Screen",
    "Interview",
    "Offer",
    "Hired",
    "Rejected",
    "Withdrawn",
    "screen",
    "",
)

CHOICES_BY_COLUMN = {
    "region": REGIONS,
    **dict.fromkeys(
        ("specialty", "target_specialty", "primary_specialty", "team_specialty_focus"),
        SPECIALTIES,
    ),
    **dict.fromkeys(("from_stage", "to_stage"), STAGES),
    "source_type": ("Agency", " agency ", "Job Board", "Referral", ""),
    "status": (
        "Open",
        "Closed",
        "closed ",
        " Closed",
        "Cancelled",
        "Cancelled",
        "CANCELLED ",
        "",
    ),
    "offer_status": (
        "Accepted",
        "accepted  ",
        " Accepted",
        "Declined",
        "DECLINED ",
        "Pending",
        " ",
    ),
    "decline_reason": (
        "Pay",
        " pay ",
        "PAY",
        "unknown",
        "",
        " ",
        'Said "no",\nthen \\ left',
        "Distância",
    ),
    "capacity_target_open_reqs": (0, 1, 2, 4, 200),
    "days_in_previous_stage": (-2, 0, 1, 3, 4, 9, 40),
    "sla_days_target": (0, 3, 9),
    "applications_completed": (-1, 0, 0, 1, 2),
    "spend_usd": ("0.00", "0.01", "2.01", "-2.01", "99.99"),
    "performance_rating_6mo": ("1.0000", "3.3333", "4.0001", "5.0000"),
}
CHOICES_BY_TYPE = {
    "string": ("Ada", " ada", "Zoë ", ""),
    "boolean": (True, False),
    "int": (-1, 0, 7, 2**31 - 1),
}

# Dates cluster around the jobs' cutoff dates, at offsets that match their rule thresholds.
ANCHOR_DAYS = (
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 7, 1),
    date(2026, 1, 1),
    date(2026, 3, 31),
)
DAY_OFFSETS = (
    -365,
    -181,
    -180,
    -91,
    -90,
    -61,
    -60,
    -31,
    -30,
    -30,
    -1,
    0,
    0,
    0,
    1,
    1,
    30,
)
CLOCK_TIMES = (time.min, time.min, time(2, 30), time.max)


def write_messy_sources(output_dir: Path, seed: int) -> str:
    """Write the source tables generated from `seed` and return their directory."""
    rng = random.Random(seed)
    tables = {}
    for table_name, row_count in ROW_COUNTS.items():
        columns = COLUMNS[table_name]
        rows = [
            tuple(
                _generate_value(rng, name, data_type)
                for name, data_type in columns.items()
            )
            for _ in range(row_count)
        ]
        duplicates = rng.choices(rows, k=row_count // 8)
        if table_name == "fact_stage_event":
            # Retried events have a different ID and may arrive in a different load.
            duplicates += [
                ("RETRY", *row[1:-1], rng.choice(rows)[-1])
                for row in rng.choices(rows, k=row_count // 8)
            ]
        tables[table_name] = build_arrow_table(
            table_name, " ".join(columns), *rows, *duplicates
        )
    return write_sources(output_dir, **tables)


def _generate_value(rng: random.Random, column_name: str, data_type: str) -> object:
    if column_name != "loaded_ts" and rng.random() < 0.1:
        return None
    if column_name.endswith("_id"):
        valid_id = f"ID-{rng.randrange(ID_COUNTS.get(column_name, DEFAULT_ID_COUNT))}"
        return rng.choice(EDGE_CASE_IDS) if rng.random() < 0.15 else valid_id
    if data_type in ("date", "timestamp_ntz"):
        day = rng.choice(ANCHOR_DAYS) + timedelta(days=rng.choice(DAY_OFFSETS))
        return (
            day
            if data_type == "date"
            else datetime.combine(day, rng.choice(CLOCK_TIMES))
        )
    return rng.choice(CHOICES_BY_COLUMN.get(column_name) or CHOICES_BY_TYPE[data_type])
