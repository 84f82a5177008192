"""Intermediate results persisted to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from samefolk.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results read multiple times."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet files that are deleted when the application exits.

    Prefer this to ``checkpoint`` for large results and loops: a checkpoint inherits its plan's size
    estimate, which each subsequent join multiplies, whereas a Parquet scan uses the actual size.
    """
    return _write_and_reload(df, new_scratch_folder(df.sparkSession, "spill"))


class RollingCheckpoint:
    """Persists loop state at each iteration, retaining only the latest checkpoint."""

    def __init__(self):
        self._latest: HadoopFileSystem | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist the next state, invalidating any DataFrame derived from the previous one."""
        spark, previous = df.sparkSession, self._latest
        self._latest = HadoopFileSystem(spark, new_scratch_folder(spark, "rolling"))
        persisted_df = _write_and_reload(df, self._latest.root)
        if previous is not None:
            previous.remove()
        return persisted_df


class AppendOnlyCheckpoint:
    """Accumulates rows across loop iterations, writing each row only once."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark, "pile")

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return all rows accumulated so far."""
        return _write_and_reload(df, self._folder)


def _write_and_reload(df: DataFrame, scratch_path: str) -> DataFrame:
    # This write's shuffle files are never reused, so clean them up without waiting for GC.
    spark = df.sparkSession
    previous_setting = df.sparkSession.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("append").parquet(scratch_path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    HadoopFileSystem(spark, scratch_path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        HadoopFileSystem(spark, configured_dir).root
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        sc.setCheckpointDir(_get_local_checkpoint_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="samefolk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
