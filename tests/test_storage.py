"""Test atomic table replacement and scratch storage in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error
from samefolk.sources import scratch
from samefolk.sources.inputs import read_table
from samefolk.sources.warehouse import Warehouse
from tests.support import assert_same_rows


def test_table_can_be_replaced_from_itself_and_read_by_later_run(
    spark, warehouse, tmp_path
):
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 0"))
    assert_same_rows(spark.table("under_test.numbers"), [(1,), (2,)])
    reopened_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "later_run")
    assert_same_rows(reopened_warehouse.read("numbers"), [(1,), (2,)])
    (superseded,) = reopened_warehouse.versions("numbers").superseded()
    assert Path(urlparse(superseded).path).is_dir()


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.replace(
            "numbers", spark.range(9).filter(raise_error("on purpose").isNull())
        )
    for df in (warehouse.read("numbers"), warehouse.table("numbers")):
        assert_same_rows(df, [(0,), (1,)])


def test_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")
    with pytest.raises(FileNotFoundError):
        warehouse.link("nothing", "/no/such/table.parquet", "id int")


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.spill(spark.range(1)).inputFiles()[0]
    )


def test_cluster_without_checkpoint_dir_raises():
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(sparkContext=yarn_context, conf={}), "anything"
        )


def test_rolling_checkpoint_deletes_old_state_and_append_only_retains_all_rows(spark):
    rolling = scratch.RollingCheckpoint()
    append_only = scratch.AppendOnlyCheckpoint(spark)
    df = rolling.keep(spark.range(1, 2))
    initial_files = df.inputFiles()
    for _ in range(2):
        df = rolling.keep(df.repartition("id").selectExpr("id * 2 AS id"))
        accumulated = append_only.add(df)
    assert_same_rows(accumulated, [(2,), (4,)])
    assert not any(Path(urlparse(file).path).exists() for file in initial_files)
