"""Tests for reading source tables and CSV extracts. All edge-case and malformed text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelens.errors import SourceError
from hirelens.plans.queries import load_source_tables, refresh_warehouse
from hirelens.sources.extracts import CSV_OPTIONS, ingest_extract
from hirelens.sources.footers import sample_file_per_schema
from hirelens.sources.schemas import CORE_TABLES
from hirelens.sources.tables import SourceTables, read_validated
from tests.builders import build_arrow_table, write_sources
from tests.comparison import rows_of

HEADER = "offer_id,application_id,offer_date,proposed_start_date,offer_status,decline_reason,time_to_accept_days\n"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table dim_role is missing"):
        load_source_tables(spark, str(tmp_path))


def test_reports_all_schema_errors_and_writes_nothing(spark, tmp_path, warehouse):
    source_dir = write_sources(
        tmp_path / "sources",
        dim_role=build_arrow_table("dim_role").drop_columns("specialty"),
        fact_offer=build_arrow_table("fact_offer").set_column(
            2, "offer_date", pa.array([], pa.string())
        ),
    )
    with pytest.raises(
        SourceError,
        match="dim_role.specialty is missing.*fact_offer.offer_date is string, not date",
    ):
        load_source_tables(spark, source_dir, warehouse.location.uri)
    assert not warehouse.location.exists()


@pytest.mark.parametrize("job", [load_source_tables, refresh_warehouse])
@pytest.mark.parametrize(
    ("name", "values", "problem"),
    [("speciality", ["Urology"], "missing"), ("specialty", [7], "bigint, not string")],
)
def test_schema_mismatch_in_one_file_fails_job_and_reports_path(
    spark, tmp_path, warehouse, job, name, values, problem
):
    for table in CORE_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
        pq.write_table(
            build_arrow_table(table), tmp_path / f"{table}.parquet" / "a.parquet"
        )
    valid_table = build_arrow_table("dim_role", "role_id specialty", ("R", "Urology"))
    pq.write_table(
        valid_table.set_column(1, name, pa.array(values)),
        tmp_path / "dim_role.parquet" / "b [2].parquet",
    )
    pq.write_table(valid_table, tmp_path / "dim_role.parquet" / "c.parquet")
    with pytest.raises(
        SourceError,
        match=rf"^column dim_role.specialty is {problem}[^;]*/b \[2\].parquet$",
    ):
        job(spark, str(tmp_path), warehouse.location.uri)
    assert not warehouse.location.exists()


def test_schema_validation_accepts_partition_columns(spark, raw, tmp_path):
    daily_df = raw(
        "fact_job_board_daily", "date clicks", ("2024-01-01", 1), ("2024-01-02", 2)
    )
    daily_df.write.partitionBy("date").parquet(str(tmp_path / "days"))
    validated_df = read_validated(spark, tmp_path / "days", "fact_job_board_daily")
    assert rows_of(validated_df.select(daily_df.columns)) == rows_of(daily_df)


def test_schema_sampling_returns_every_file_executors_cannot_open(spark):
    files = ["unknown://elsewhere/a.parquet", "unknown://elsewhere/b.parquet"]
    assert sample_file_per_schema(spark, {"dim_role": files}) == [
        ("dim_role", file) for file in sorted(files)
    ]


def test_source_load_is_idempotent(spark, messy_dir, warehouse):
    for _ in range(2):
        load_source_tables(spark, messy_dir, warehouse.location.uri)
    for name, source_df in SourceTables(spark, messy_dir).items():
        assert rows_of(warehouse.table(name).read()) == rows_of(source_df)


@pytest.mark.parametrize("written_by", ["hand", "Spark"])
def test_free_text_round_trips_through_csv_extract(
    raw, tmp_path, warehouse, written_by
):
    rng = random.Random(9)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "é",
        "\u2028",
        "\ufeff",
        "\U0001f600",
        "x",
    ]
    texts = [None, "", " ", '""', "null", "\\N", "long " * 5000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(500)]
    offers_df = raw(
        "fact_offer", "offer_id decline_reason", *((text, text) for text in texts)
    )
    extract_path = tmp_path / "offers.csv"
    if written_by == "Spark":
        offers_df.write.csv(str(extract_path), **CSV_OPTIONS)
    else:
        fields = [
            "" if text is None else '"' + text.replace('"', '""') + '"'
            for text in texts
        ]
        extract_path.write_bytes(
            (HEADER + "".join(f"{field},,,,,{field},\n" for field in fields)).encode()
        )
    ingest_extract(str(extract_path), "fact_offer", warehouse)
    assert rows_of(warehouse.table("fact_offer").read()) == rows_of(offers_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_raw_text(tmp_path, warehouse, line_end):
    records = "good,A,2024-02-29,,Accepted,,-3\nbad dates,A,n/a,2024,,,1\nbad day,A,2023-02-29,,,,1.5\nshort,A\n"
    (tmp_path / "offers.csv").write_text(HEADER + records, newline=line_end)
    ingested_df = ingest_extract(str(tmp_path / "offers.csv"), "fact_offer", warehouse)
    assert rows_of(
        ingested_df.select("offer_id", "time_to_accept_days", "is_rejected")
    ) == [
        ("bad dates", 1, True),
        ("bad day", None, True),
        ("good", -3, False),
        ("short", None, True),
    ]
    rejected = {
        row.offer_id: row.unreadable
        for row in warehouse.table("fact_offer_rejected").read().collect()
    }
    assert rejected == {
        "bad dates": {"offer_date": "n/a", "proposed_start_date": "2024"},
        "bad day": {"offer_date": "2023-02-29", "time_to_accept_days": "1.5"},
        "short": {"_record": "short,A"},
    }


def test_rejects_extract_with_mismatched_header(tmp_path, warehouse):
    swapped_header = HEADER.replace(
        "offer_id,application_id", "application_id,offer_id"
    )
    (tmp_path / "offers.csv").write_text(swapped_header + "A,O,2024-01-01,,,,\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest_extract(str(tmp_path / "offers.csv"), "fact_offer", warehouse)
    assert not warehouse.location.exists()
