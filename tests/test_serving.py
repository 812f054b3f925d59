"""Tests for querying published tables through views and serving reports from them."""

from datetime import date

import pytest

from hirelens.catalog import QUERIES
from hirelens.cli import main
from hirelens.definitions import get_sql_definition
from hirelens.errors import InputError
from hirelens.plans import queries
from hirelens.reports.serving import REPORTS, serve_report
from hirelens.warehouse import specs
from hirelens.warehouse.publishing import stage_load, publish
from hirelens.warehouse.store import Warehouse
from hirelens.warehouse.views import register_views
from tests.ahead import precompute_results
from tests.comparison import assert_same_table, connect


@pytest.fixture(scope="module")
def refreshed(spark, messy_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("served"))
    queries.refresh_warehouse(spark, messy_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


@pytest.fixture(scope="module")
def served(request, refreshed):
    yield from precompute_results(
        request, lambda name: serve_report(refreshed, name).toArrow(), "name"
    )


def create_regions_df(spark, *keys):
    return spark.createDataFrame(
        [(key, "WEST") for key in keys], "region_key int, region_name string"
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_marts_matches_sql_on_raw_tables(served, messy_dir, name):
    assert_same_table(
        served[(name,)].result(),
        connect(messy_dir).sql(get_sql_definition(name)).to_arrow_table(),
    )


@pytest.mark.parametrize("name", ["backlog_heatmap", "latest_cost_per_hire"])
@pytest.mark.parametrize("as_of", [date(2025, 11, 30), date(2031, 1, 31)], ids=str)
def test_serves_report_for_custom_as_of_date(spark, refreshed, messy_dir, name, as_of):
    assert_same_table(
        serve_report(refreshed, name, as_of).toArrow(),
        QUERIES[name](spark, messy_dir, as_of).toArrow(),
    )


def test_dashboard_reads_only_warehouse_fact_tables(refreshed):
    files = serve_report(refreshed).inputFiles()
    assert files and all(
        file.startswith(f"file://{refreshed.location.uri}/fact_") for file in files
    )


def test_missing_mart_is_reported_and_not_rebuilt(spark, messy_dir, warehouse, caplog):
    queries.build_enterprise_health(spark, messy_dir, warehouse.location.uri)
    assert {row.page for row in serve_report(warehouse).collect()} == {"health"}
    assert "fact_staffing_risk has not been published" in caplog.text
    with pytest.raises(FileNotFoundError, match="fact_recruiter_capacity"):
        serve_report(warehouse, "workload_pareto")
    with pytest.raises(InputError, match="cannot answer"):
        serve_report(warehouse, "stage_bottlenecks")


def test_view_reflects_latest_committed_load(spark, tmp_path):
    session = spark.newSession()
    assert register_views(
        Warehouse(session, tmp_path)
    ) == [] and not session.catalog.tableExists("dim_region")

    def read_region_keys():
        return sorted(
            row.region_key for row in session.sql("SELECT * FROM dim_region").collect()
        )

    writer = Warehouse(spark, f"file://{tmp_path}/")
    publish(writer, specs.DIM_REGION, create_regions_df(spark, 1))
    assert read_region_keys() == [1]
    staged_load = stage_load(writer, specs.DIM_REGION, create_regions_df(spark, 2, 3))
    assert read_region_keys() == [1]
    staged_load.commit()
    assert not publish(
        writer, specs.DIM_REGION, create_regions_df(spark, 4, 4)
    ).accepted
    assert read_region_keys() == [2, 3]
    assert session.table("dim_region").columns == [
        *(field.name for field in specs.DIM_REGION.fields),
        "created_ts",
    ]


def test_registering_another_warehouse_replaces_views(spark, refreshed, tmp_path):
    session = spark.newSession()
    first_warehouse = Warehouse(session, tmp_path)
    publish(first_warehouse, specs.DIM_REGION, create_regions_df(spark, -1))
    assert len(register_views(Warehouse(session, refreshed.location.uri))) == 9
    assert (
        register_views(first_warehouse)
        == ["dim_region"]
        == [table.name for table in session.catalog.listTables()]
    )
    register_views(Warehouse(session, refreshed.location.uri))
    publish(first_warehouse, specs.DIM_REGION, create_regions_df(spark, -2))
    assert session.table("dim_region").filter("region_key < 0").isEmpty()


def test_database_views_are_visible_to_other_sessions(spark, warehouse):
    register_views(warehouse, "recruiting")
    for keys in ([1], [2, 3]):
        publish(warehouse, specs.DIM_REGION, create_regions_df(spark, *keys))
        assert spark.newSession().table("recruiting.dim_region").count() == len(keys)


def test_cli_runs_serve_and_sql_commands(refreshed, capsys):
    warehouse_dir = refreshed.location.uri
    assert (
        main(
            [
                "serve",
                warehouse_dir,
                "--report",
                "over_capacity_summary",
                "--month",
                "2025-12",
            ]
        )
        == 0
    )
    assert (
        main(["sql", warehouse_dir, "SELECT count(*) AS members FROM dim_region"]) == 0
    )
    stdout = capsys.readouterr().out
    assert "percent_over_capacity" in stdout and "members" in stdout
