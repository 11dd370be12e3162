"""Test stored tables, the shared checkpoint directory and input preparation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from depotflow import Replenishment
from depotflow.plans.prepare import (
    prepare_inputs,
    count_prepared_rows,
    write_central_audit,
)
from depotflow.session import new_scratch_path, get_shared_folder
from depotflow.sources.tables import SchemaError
from tests.compare import collect_rows
from tests.small_chain import DEPOT, TABLES
from tests.tables import create_flow


def test_replace_accepts_dataframe_derived_from_same_table(spark, store):
    table = store.table("numbers")
    original_df = table.replace(spark.range(3), step=1)
    table.replace(original_df.filter("id > 0"), note="kept")
    reopened = store.table("numbers")
    assert (collect_rows(reopened.read()), original_df.count()) == ([(1,), (2,)], 3)
    assert reopened.progress == {"step": 1, "note": "kept"}
    (superseded_path,) = reopened.manifest.superseded_folders()
    assert spark.read.parquet(superseded_path).count() == 3


def test_failed_write_leaves_table_unchanged(spark, store):
    store.table("numbers").replace(spark.range(3), step=1)
    failing_df = spark.range(99).filter(F.assert_true(F.col("id") < 98).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.table("numbers").replace(failing_df, step=2)
    reopened = store.table("numbers")
    assert (reopened.read().count(), reopened.progress) == (3, {"step": 1})


def test_concurrent_writer_is_rejected(spark, store):
    first_writer = store.table("numbers")
    second_writer = store.table("numbers")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(2))


def test_appended_parts_are_compacted_in_tiers(spark, store, monkeypatch):
    monkeypatch.setattr("depotflow.sinks.tables.PARTS_PER_MERGE", 3)
    for batch_id in (*range(13), 12):
        store.table("numbers").append(
            spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
    table = store.table("numbers")
    assert collect_rows(table.read()) == list(zip(range(13)))
    assert [table.read([part]).count() for part in table.parts] == [9, 3, 1]


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.table("nothing").read()


def make_session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = checkpoint_dirs.append
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_scratch_path_is_under_configured_checkpoint_dir():
    session, checkpoint_dirs = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(make_session_stub("local[2]", {})[0])).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", {})[0])


DIRTY_TABLES = TABLES | {
    "box_sizes": [*TABLES["box_sizes"], ("P5", 8), ("P2", 6), (None, 3)],
    "reserves": [*TABLES["reserves"], ("S4", "P4", 13, 10, 0, 3)],
    "inventory_history": [*TABLES["inventory_history"], (2024, 13, DEPOT, "S1", 5)],
}


def test_prepared_and_raw_inputs_produce_same_form_lines(spark, store):
    flow = create_flow(spark, DIRTY_TABLES)
    counts = collect_rows(count_prepared_rows(prepare_inputs(flow, store)))
    prepared_flow = prepare_inputs(flow, store)
    assert collect_rows(count_prepared_rows(prepared_flow)) == counts
    assert collect_rows(prepared_flow.lines) == collect_rows(flow.lines)
    assert collect_rows(store.quarantine("snapshots").read(), "snapshot_month") == [
        (13,)
    ]
    assert collect_rows(store.quarantine("lookups").read(), "lookup_key", "reason") == [
        (None, "null_key"),
        *[("P5", "conflict")] * 2,
        *[("S4", "conflict")] * 2,
    ]


def test_audit_quarantines_conflicting_reserves(spark, store):
    audit_df = write_central_audit(create_flow(spark, DIRTY_TABLES), store)
    assert collect_rows(audit_df.filter("not_removed != 0"), "sku") == [("S1",)]
    assert collect_rows(store.quarantine("reserves").read(), "lookup_key") == [
        ("S4",),
        ("S4",),
    ]


def test_all_schema_errors_are_reported_before_any_write(spark, store):
    invalid_df = spark.createDataFrame([(1,)], "code int")
    flow = Replenishment(
        create_flow(spark, TABLES).tables.replacing(box_sizes=invalid_df)
    )
    with pytest.raises(
        SchemaError, match="code should be string but is int;.*box_quant.*missing"
    ):
        prepare_inputs(flow, store)
    assert not Path(store.folder).exists()
