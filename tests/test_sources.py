"""Tests for atomic publishing, merges and lossless CSV round trips."""

from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.commands import retention
from shelfcast.operators.checks import VerificationError, require_unique
from shelfcast.session import run_in_parallel, get_checkpoint_dir
from shelfcast.sources import files
from shelfcast.sources.csv_files import MALFORMED, read_csv
from shelfcast.sources.merge import merge_by_day
from shelfcast.sources.warehouse import Warehouse
from tests.builders import NOON, june, make_df
from tests.support import assert_same_rows, collect_dict, column, collect_tuples


def inject_failure(df):
    return df.filter(F.assert_true(F.rand() < 0, "made to fail").isNull())


def test_replace_overwrites_table_without_affecting_existing_readers(spark, warehouse):
    assert not warehouse.has("t")
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    original_df = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", original_df.selectExpr("id + 10 AS id"))
    assert sorted(column(warehouse.read("t"), "id")) == [10, 11, 12]
    assert original_df.count() == 3


def test_failed_or_rejected_write_is_not_published(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace("t", inject_failure(spark.range(5)))
    with pytest.raises(VerificationError):
        duplicated_df = spark.range(5).union(spark.range(5))
        warehouse.replace("t", duplicated_df, lambda df: require_unique(df, ["id"]))
    assert (warehouse.read("t").count(), warehouse.version("t")) == (3, 1)
    assert warehouse.superseded("t") == []

    warehouse.replace("t", spark.range(4))
    assert warehouse.read("t").count() == 4
    assert len(warehouse.superseded("t")) == 3


def test_append_preserves_existing_rows_unless_part_name_is_reused(spark, warehouse):
    warehouse.append("t", spark.range(1))
    warehouse.append("t", spark.range(10, 12), "named")
    warehouse.append("t", spark.range(20, 21), "named")
    assert sorted(column(warehouse.read("t"), "id")) == [0, 20]
    assert [Path(version_dir).name for version_dir in warehouse.superseded("t")] == [
        "v00000002"
    ]


def test_merge_rewrites_only_affected_date_partitions(spark, warehouse):
    def merge(*rows):
        batch_df = make_df(spark, "day date, value int", rows)
        max_value = F.max("value").alias("value")
        return merge_by_day(
            warehouse,
            "t",
            batch_df,
            lambda df: df.groupBy("day").agg(max_value),
            F.col("day"),
        )

    merge((june(1), 1), (june(2), 1), (None, 1))
    unaffected_files = warehouse.read("t", ["2024-06-01"]).inputFiles()
    rewritten_df = merge((june(2), 5), (june(3), 5), (None, 0))
    merge()
    assert collect_dict(rewritten_df, "day", "value") == {
        june(2): 5,
        june(3): 5,
        None: 1,
    }
    stored_df = warehouse.read("t")
    assert collect_dict(stored_df, "day", "value") == {
        june(1): 1,
        june(2): 5,
        june(3): 5,
        None: 1,
    }
    assert unaffected_files and set(unaffected_files) < set(stored_df.inputFiles())


@pytest.mark.parametrize("by_day", [False, True])
def test_upserts_append_until_compaction_threshold(
    spark, warehouse, monkeypatch, by_day
):
    monkeypatch.setattr("shelfcast.sources.warehouse.MAX_CHANGE_FOLDERS", 3)
    partition_expr = F.col("id") >= 50 if by_day else None
    expected = {}

    def upsert(first_id, last_id, value):
        updates_df = spark.range(first_id, last_id + 1, 1, 1).withColumn(
            "value", F.lit(value)
        )
        warehouse.upsert("t", updates_df, ["id"], day=partition_expr)
        expected.update(dict.fromkeys(range(first_id, last_id + 1), value))
        assert collect_dict(warehouse.read("t"), "id", "value") == expected
        return {
            path for path in warehouse.read("t").inputFiles() if "v00000001" in path
        }

    base_files = upsert(0, 99, "old")
    assert upsert(1, 2, "a") == upsert(2, 3, "b") == upsert(1, 1, "c") == base_files
    assert len(warehouse.read("t").inputFiles()) == len(base_files) + 1
    assert upsert(-20, 5, "d") == base_files
    assert len(upsert(5, 6, "e")) == by_day


def test_derived_table_is_recomputed_when_source_changes(spark, warehouse):
    warehouse.replace("copy", spark.range(1), sources=["original"])
    assert warehouse.read_or("copy", lambda: spark.range(9)).count() == 1
    warehouse.replace("original", spark.range(2))
    assert warehouse.read_or("copy", lambda: spark.range(9)).count() == 9


def test_retention_lists_only_unreferenced_directories(spark, warehouse):
    for _ in range(2):
        warehouse.replace("reports/t", spark.range(1))
        warehouse.upsert("u", spark.range(1), ["id"])
    Path(warehouse.root, "a note").touch()
    assert collect_tuples(retention(warehouse).result) == [
        ("reports/t", f"{warehouse.root}/reports/t/v00000001")
    ]


@pytest.mark.parametrize(
    ("last", "is_split"), [('a ""b"", c', True), ("two\nlines", False)]
)
def test_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, settings, last, is_split
):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    path = tmp_path / "t.csv"
    path.write_text("id,kind\n" + "1,prior\n" * 3000 + f'2,"{last}"\n')
    df = read_csv(spark, str(path), StructType.fromDDL("id int, kind string"))
    assert (df.rdd.getNumPartitions() > 1) == is_split
    counts = collect_dict(df.groupBy("kind").count(), "kind", "count")
    assert counts == {"prior": 3000, last.replace('""', '"'): 1}


def test_csv_round_trip_preserves_arbitrary_text(spark, warehouse):
    rng, tokens = Random(2), [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "'",
        "é",
        "NULL",
    ]
    texts = [None, "", *tokens, "x" * 5000]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(3000)]
    df = make_df(
        spark,
        "first string, id int, amount decimal(6,1), sent timestamp, last string",
        [
            (
                text,
                row_id,
                rng.choice((None, 7.5)),
                NOON + timedelta(microseconds=row_id),
                text,
            )
            for row_id, text in enumerate(texts)
        ],
    )
    export_dir = warehouse.export_csv("texts", df)
    assert_same_rows(
        collect_tuples(read_csv(spark, export_dir, df.schema)), collect_tuples(df)
    )


def test_csv_with_crlf_line_endings_and_malformed_records(spark, tmp_path):
    # Synthetic test file with a deliberately malformed record.
    path = tmp_path / "t.csv"
    schema = StructType.fromDDL("id int, name string")
    path.write_bytes(b'id,name\r\n1,"a,b"\r\nx,broken\r\n3,\r\n')
    permissive_df = read_csv(spark, str(path), schema, keep_malformed=True)
    assert collect_dict(permissive_df.filter(F.isnull(MALFORMED)), "id", "name") == {
        1: "a,b",
        3: None,
    }
    assert [row[-1].strip() for row in collect_tuples(permissive_df) if row[-1]] == [
        "x,broken"
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), schema).collect()


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "t.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path / "t.csv"), StructType.fromDDL("a int, b int")
        ).collect()


def test_list_dir_handles_special_characters(spark, tmp_path):
    parent_dir = tmp_path / "a, b"
    names = ["part=1", "x,y", "{z}"]
    assert files.list_dir(spark, str(parent_dir)) == []
    parent_dir.mkdir()
    assert files.list_dir(spark, str(parent_dir)) == []
    for name in names:
        (parent_dir / name).mkdir()
    assert files.list_dir(spark, f"{parent_dir}/") == names


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    initial_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "a").write_text("22")
    assert files.fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_scratch_warehouses_use_unique_paths_under_checkpoint_dir(spark):
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.root != second.root and first.root.startswith(
        get_checkpoint_dir(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)
