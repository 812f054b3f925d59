"""Tests for warehouse tables, their constraints and the shared scratch directory."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, upper

from hirelens import runtime
from hirelens.files import Location
from hirelens.runtime import (
    leaves_only_its_result,
    materialize,
    materialized,
    shared_folder,
)
from hirelens.warehouse.constraints import Field, TableSpec
from hirelens.warehouse.publishing import stage_load, publish
from tests.comparison import rows_of

SPEC = TableSpec(
    "amounts",
    key=("id", "kind"),
    fields=(
        Field("id", "string", required=True, max_length=3),
        Field("kind", "string", required=True, default="any"),
        Field("amount", "int"),
        Field("loud_id", "string", computed=lambda: upper("id")),
    ),
)


@pytest.fixture
def good_rows(spark):
    return spark.createDataFrame(
        [(7, "éèê", "not declared")], "amount long, id string, extra string"
    )


def test_publish_conforms_rows_to_spec_and_adds_created_ts(warehouse, good_rows):
    assert publish(warehouse, SPEC, good_rows).accepted
    stored_df = warehouse.table("amounts").read()
    assert stored_df.dtypes == [
        *((f.name, f.data_type) for f in SPEC.fields),
        ("created_ts", "timestamp_ntz"),
    ]
    *values, created_ts = stored_df.first()
    assert values == ["éèê", "any", 7, "ÉÈÊ"]
    assert created_ts is not None


@pytest.mark.parametrize(
    ("rows", "refusal"),
    [
        ([("a", None), ("a", None)], "2 rows break not_null on kind"),
        ([("abc ", "x")], "1 rows break max_length on id"),
        ([("a", "x")] * 3 + [("A", "x")], "2 rows break primary_key on id,kind"),
    ],
)
def test_rejected_load_preserves_previous_version(
    spark, warehouse, good_rows, rows, refusal
):
    publish(warehouse, SPEC, good_rows)
    rows_before = rows_of(warehouse.table("amounts").read())
    load = publish(
        warehouse, SPEC, spark.createDataFrame(rows, "id string, kind string")
    )
    assert (load.accepted, load.refusals, load.rows.count()) == (
        False,
        [refusal],
        len(rows),
    )
    assert rows_of(warehouse.table("amounts").read()) == rows_before


def test_staged_rows_are_invisible_until_committed(warehouse, good_rows):
    load = stage_load(warehouse, SPEC, good_rows)
    with pytest.raises(FileNotFoundError):
        warehouse.table("amounts").read()
    load.commit()
    assert warehouse.table("amounts").read().count() == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(100).filter(
                assert_true(col("id") < 99, "made to fail").isNull()
            )
        )
    assert table.read().count() == 3


def test_commit_fails_on_concurrent_write_conflict(spark, warehouse):
    table = warehouse.table("numbers")
    stale_version = table.stage(spark.range(3))
    table.replace(spark.range(5))
    with pytest.raises(FileExistsError):
        table.commit(stale_version)
    assert table.read().count() == 5


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("numbers")
    snapshot_df = table.replace(spark.range(3))
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    assert table.unused_folders() == [
        str(Path(snapshot_df.inputFiles()[0].removeprefix("file://")).parent)
    ]


def test_create_text_does_not_overwrite_existing_file(warehouse):
    file = warehouse.location / "note.txt"
    file.create_text("río")
    with pytest.raises(FileExistsError):
        file.create_text("other")
    assert (file.read_text(), warehouse.location.names()) == ("río", ["note.txt"])


def test_exactly_one_concurrent_writer_creates_file(warehouse):
    barrier = Barrier(6)

    def try_create(file, text):
        barrier.wait()
        try:
            file.create_text(text)
        except FileExistsError:
            return ""
        return text

    with ThreadPoolExecutor(6) as pool:
        for trial in range(20):
            file = warehouse.location / str(trial)
            assert (
                "".join(pool.map(try_create, [file] * 6, "abcdef")) == file.read_text()
            )


def test_current_version_lookup_avoids_full_commit_log_scan(
    spark, warehouse, monkeypatch
):
    warehouse.table("numbers").replace(spark.range(3))
    log_dir = Path(warehouse.location.uri, "numbers", "log")
    first_entry = json.loads((log_dir / "00000001.json").read_text())
    for number in range(2, 3001):
        (log_dir / f"{number:08d}.json").write_text(
            json.dumps(first_entry | {"number": number, "loads": [1, 2, 3, 7]})
        )

    resolve_spy = Mock(side_effect=Location._resolve)
    monkeypatch.setattr(Location, "_resolve", lambda location: resolve_spy(location))
    monkeypatch.delattr(Location, "names")
    table = warehouse.table("numbers")
    assert table.current().number == 3000 and resolve_spy.call_count < 30
    resolve_spy.reset_mock()
    assert table.current().loads == [[1, 3], [7, 7]] and resolve_spy.call_count == 2


def test_out_of_order_load_ids_are_merged_into_ranges(spark, warehouse):
    table = warehouse.table("numbers")
    for load_id in (5, 1, 3, 2):
        table.append(spark.range(1), load_id)
    assert table.current().loads == [[1, 3], [5, 5]]
    assert [load_id for load_id in range(7) if table.has_load(load_id)] == [1, 2, 3, 5]


def test_materialized_uses_shared_dir_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "someone else's").touch()
    with materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(shared_dir)
    assert not file.exists() and (shared_dir / "someone else's").exists()


def test_job_cleanup_deletes_scratch_tables_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runtime, "shared_folder", lambda session: Location(session, str(tmp_path))
    )

    @leaves_only_its_result
    def duplicate_rows(df):
        return materialize(df).union(materialize(df))

    input_df = materialize(spark.range(3))
    assert (
        duplicate_rows(input_df).count(),
        input_df.count(),
        len(list(tmp_path.iterdir())),
    ) == (6, 3, 2)


def test_cluster_session_requires_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_local_session_gets_shared_dir_without_setting_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "local[2]"
    assert shared_folder(session) == shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()
