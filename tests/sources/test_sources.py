import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.store import KeyedStore
from fitloom.sources.tables import read_delimited
from fitloom.sources.weights import read_tensors, build_tensors_table


def test_headerless_files_get_names_and_inferred_types(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('1,2.5,"a,""b"""\n2,?,c\n')
    df = read_delimited(spark, str(tmp_path), names=["n", "x", "text"], missing="?")
    assert df.dtypes == [("n", "int"), ("x", "double"), ("text", "string")]
    assert df.collect() == [(1, 2.5, 'a,"b"'), (2, None, "c")]


def test_quoted_fields_preserve_empty_strings_and_newlines(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('1,""\n,\n3,"a\nb"\n')
    df = read_delimited(
        spark, str(tmp_path), schema="n int, text string", multiline=True
    )
    assert df.collect() == [(1, ""), (None, None), (3, "a\nb")]


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("b,a\n1,2\n")
    assert read_delimited(
        spark, str(tmp_path), header=True, schema="b int, a int"
    ).collect() == [(1, 2)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(
            spark, str(tmp_path), header=True, schema="a int, b int"
        ).collect()


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.read("table")
    folder.write("table", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        folder.write(
            "table", spark.range(9).withColumn("id", raise_error("lost").cast("bigint"))
        )
    assert folder.read("table").count() == 3
    folder.write("table", spark.range(5))
    assert (folder.read("table").count(), folder.read_log("table").count()) == (5, 8)


def test_store_upserts_latest_version_and_writes_only_changes(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    store = KeyedStore(folder, "items", ["key"], "version")
    late_batch = [("a", 1, "older"), ("b", 4, None), ("c", 1, "new"), ("c", 1, "new")]
    for batch in ([("a", 2, "edit"), ("b", 3, "first")], late_batch, late_batch):
        store.merge(
            create_small_dataframe(
                spark, batch, "key string, version int, value string"
            )
        )
    assert sorted(store.read().collect()) == [
        ("a", 2, "edit"),
        ("b", 4, None),
        ("c", 1, "new"),
    ]
    assert folder.read_log("items").count() == 4


def test_store_skips_versions_superseded_by_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fitloom.sources.store.COMPACTED_TOGETHER", 2)
    store = KeyedStore(OutputFolder(spark, tmp_path), "items", ["key"], "version")
    for version in range(6):
        store.merge(
            create_small_dataframe(
                spark, [(version % 4, version)], "key int, version int"
            )
        )
    assert sorted(store.read().collect()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
    assert {path.split("/")[-2] for path in store.read().inputFiles()} == {
        "v000004",
        "v000006",
    }


def test_weights_round_trip_through_table(spark):
    tensors = {"embed": np.arange(24.0).reshape(12, 2), "query": np.eye(2)}
    weights_df = build_tensors_table(
        spark, "model", tensors, {"embed": list("abcdefghijkl")}
    )
    matrices, names = read_tensors(weights_df, "model")
    assert all(np.array_equal(matrices[name], tensors[name]) for name in tensors)
    assert names == {"embed": list("abcdefghijkl"), "query": ["dim0", "dim1"]}
    with pytest.raises(KeyError):
        read_tensors(weights_df, "other")
