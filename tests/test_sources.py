"""Tests for reading input files and writing results. All test data is synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tabrisk import runtime
from tabrisk.roles import Roles
from tabrisk.runtime import create_small_df
from tabrisk.sources import merged
from tabrisk.sources.bucketed import get_or_create_bucketed_table
from tabrisk.sources.results import get_current_version, read_result, write_result
from tabrisk.sources.tables import read_csv
from tests.checks import collect_tuples

ROLES = Roles("y", ("flag",), ("x",))


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('y,x,note\n1,2.5,"a, ""b"""\n0,NA,\n')
    df = read_csv(spark, f"{tmp_path}/plain.csv")
    assert df.dtypes == [("y", "int"), ("x", "double"), ("note", "string")]
    assert collect_tuples(df) == [(0, None, None), (1, 2.5, 'a, "b"')]


def test_write_result_overwrites_only_on_success(spark, tmp_path):
    path = str(tmp_path)
    write_result(spark.range(5), path)
    assert write_result(spark.range(3), path).count() == 3
    with pytest.raises(Exception, match="lost"):
        write_result(spark.range(9).filter(raise_error("lost").isNull()), path)
    assert read_result(spark, path).count() == 3
    assert write_result(spark.range(0), path).count() == 0


def test_csv_round_trip_distinguishes_null_from_empty_string(spark, tmp_path):
    rows = [
        (1, "", None),
        (2, None, 0.5),
        (3, '"', 1.0),
        (4, " a,\nb ", None),
        (None, "null", None),
    ]
    assert (
        collect_tuples(
            write_result(
                create_small_df(spark, rows, "id int, text string, x double"),
                str(tmp_path),
                "csv",
            )
        )
        == rows
    )


def test_bucketed_table_is_written_once_and_not_shuffled_in_join(spark, tmp_path):
    for size in (1000, 0):
        bucketed_df = get_or_create_bucketed_table(
            spark.range(size), "id", str(tmp_path)
        )
    joined_df = spark.range(990, 2000).hint("merge").join(bucketed_df, "id")
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert joined_df.count() == 10 and not spark.catalog.listTables()


def test_workspace_deletes_staged_files_but_preserves_retained_output(spark):
    with runtime.Workspace(spark, "test") as workspace:
        staged_df = workspace.stage(spark.range(3))
        retained_df = workspace.keep(staged_df)
    assert retained_df.count() == 3 and not any(
        runtime.files.exists(spark, path) for path in staged_df.inputFiles()
    )


def test_merge_on_read_table_upserts_skips_replayed_batches_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_PARTS", 3)
    table = merged.MergeOnReadTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    assert table.read().isEmpty()
    for batch_id, size in [(0, 20_000), (1, 2), (1, 2), (2, 3), (3, 1), (0, 9), (4, 1)]:
        table.merge_batch(
            spark.range(size).withColumn("n", lit(1).cast("bigint")), batch_id
        )
    assert collect_tuples(table.read().filter("id < 4")) == [
        (0, 5),
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    parts = get_current_version(spark, str(tmp_path)).manifest["parts"]
    assert len(parts) <= 3 and "v000001" in parts


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf,
        "get",
        {**spark.conf.getAll, "spark.checkpoint.dir": str(tmp_path)}.get,
    )
    assert all(
        str(tmp_path) in path for path in runtime.staged(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(spark)
