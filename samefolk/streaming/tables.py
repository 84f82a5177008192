"""Incremental Parquet sinks that commit each micro-batch exactly once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from samefolk.sources.versions import VersionedOutput


class AppendTable:
    """An append-only table containing the rows of all batches.

    Each group of ``compact_every`` batches is also compacted into one folder, which readers use
    instead of the individual batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        compact_every: int | None = 64,
    ):
        self._spark = spark
        self._versions = VersionedOutput(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._compacted = VersionedOutput(spark, f"{folder}/compacted")
        self._compact_every = compact_every

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""
        if batch_id in self._versions.numbers():
            # A replayed batch must still be fully evaluated so that Spark commits its state.
            df.write.format("noop").mode("append").save()
        else:
            self._versions.write(df.select(*self._schema.names), batch_id)
        if self._compact_every and (batch_id + 1) % self._compact_every == 0:
            self._compact(batch_id // self._compact_every)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its contents prior to batch ID ``before``."""
        group_size = self._compact_every or 1
        group_ids = {
            group_id
            for group_id in self._compacted.numbers()
            if before is None or group_id < before // group_size
        }
        uncompacted_ids = [
            batch_id
            for batch_id in self._numbers(before)
            if batch_id // group_size not in group_ids
        ]
        folders = [
            *map(self._compacted.folder, group_ids),
            *map(self._versions.folder, uncompacted_ids),
        ]
        return self._rows_in(folders)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._batches([batch_id])

    def _numbers(self, before: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in self._versions.numbers()
            if before is None or batch_id < before
        ]

    def _batches(self, batch_ids: list[int]) -> DataFrame:
        return self._rows_in(
            [self._versions.folder(batch_id) for batch_id in batch_ids]
        )

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _compact(self, group_id: int) -> None:
        if group_id not in self._compacted.numbers():
            batch_ids = [
                n
                for n in self._versions.numbers()
                if n // self._compact_every == group_id
            ]
            self._compacted.write(self._batches(batch_ids).hint("rebalance"), group_id)


class UpsertTable(AppendTable):
    """A merge-on-read table containing the latest row for each key.

    Each batch writes only its changed rows. Every ``snapshot_every`` batches, a full snapshot is
    written instead, so a read never merges more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        super().__init__(spark, folder, schema, compact_every=None)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def sink(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated rows of a streaming aggregation."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(self.merge)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            changes_df = self._latest([self.read(before=batch_id), changes_df])
        self.append(changes_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its contents prior to batch ID ``before``."""
        batch_ids = self._numbers(before)
        snapshot_id = max(
            (n for n in batch_ids if n % self._snapshot_every == 0), default=0
        )
        snapshot_df = self._batches(
            [batch_id for batch_id in batch_ids if batch_id == snapshot_id]
        )
        delta_dfs = [
            self.batch(batch_id) for batch_id in batch_ids if batch_id > snapshot_id
        ]
        if not delta_dfs:
            return snapshot_df
        changes_df = self._latest(delta_dfs)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self._key), self._key, "anti"
        )
        return changes_df.unionByName(unchanged_df)

    def _latest(self, dfs: list[DataFrame]) -> DataFrame:
        dfs_with_age = (
            df.select(*self._schema.names, lit(age).alias("_age"))
            for age, df in enumerate(reversed(dfs))
        )
        is_latest = (
            row_number().over(Window.partitionBy(*self._key).orderBy("_age")) == 1
        )
        combined_df = reduce(DataFrame.union, dfs_with_age).withColumn(
            "_newest", is_latest
        )
        return combined_df.filter("_newest").drop("_age", "_newest")
