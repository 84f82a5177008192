"""Job tables, models and views, stored under one folder and registered in the Spark catalog.

Catalog definitions are also saved in the folder, for sessions without a persistent metastore.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, when
from pyspark.sql.types import StructType

from samefolk.model import PLATFORMS
from samefolk.sources.files import HadoopFileSystem
from samefolk.sources.scratch import new_scratch_folder
from samefolk.sources.versions import VersionedOutput

WAREHOUSE_SETTING = "spark.samefolk.warehouse"
OTHER_PARTITION = "other"
REJECTED_PARTITION = "rejected"
# Replaced with the warehouse's database name in SQL queries.
DATABASE_PLACEHOLDER = "<database>"


def get_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a job's output path, ``<spark.samefolk.warehouse>/<job_name>``, reused across runs.

    If that config is unset, each run gets a new folder inside the shared scratch folder.
    """
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    return f"{root}/{job_name}" if root else new_scratch_folder(spark, job_name)


def route(rejected: Column | None = None) -> Column:
    """Return each row's partition value: its lowercase platform, ``other`` or ``rejected``."""
    partition = when(col("platform").isin(*PLATFORMS), lower("platform")).otherwise(
        OTHER_PARTITION
    )
    return (
        partition
        if rejected is None
        else when(rejected, REJECTED_PARTITION).otherwise(partition)
    )


class Warehouse:
    """Tables under ``root`` that are replaced atomically and queried as ``<database>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "samefolk"):
        self.spark = spark
        self.database = database
        self._files = HadoopFileSystem(spark, root)
        self._catalog = f"{self._files.root}/_catalog"
        location = self._files.root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """Return the warehouse at ``get_job_folder``, using database ``samefolk_<job_name>``."""
        return cls(spark, get_job_folder(spark, job_name), f"samefolk_{job_name}")

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str = "samefolk"
    ) -> "Warehouse":
        """Open an existing warehouse and register all its tables and views in the catalog."""
        warehouse, definitions = cls(spark, root, database), {}
        for version in warehouse._declarations():
            definitions |= json.loads(
                warehouse._files.read_text(f"{warehouse._catalog}/{version}")
            )
        for name in sorted(definitions, key=lambda name: "query" in definitions[name]):
            warehouse._create(name, definitions[name])
        return warehouse

    def versions(self, name: str) -> VersionedOutput:
        """Return a table's versioned output, including versions from earlier sessions."""
        return VersionedOutput(self.spark, f"{self._files.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table without requiring a catalog entry."""
        return self.versions(name).read()

    def table(self, name: str) -> DataFrame:
        """Load a table from the catalog by name."""
        return self.spark.table(self._qualified(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored rows."""
        self._declare(
            {name: _build_table_metadata(self.versions(name).write(df), df.schema)}
        )
        return self.read(name)

    def link(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet data as an external table without copying or modifying it."""
        source_fs = HadoopFileSystem(self.spark, path)
        if not source_fs.exists():
            raise FileNotFoundError(f"there is no table at {source_fs.root}")
        self._declare(
            {name: _build_table_metadata(source_fs.root, StructType.fromDDL(schema))}
        )

    def publish_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace persistent views. Queries reference tables as in ``sql``."""
        self._declare({name: {"query": query} for name, query in queries.items()})

    def sql(self, query: str) -> DataFrame:
        """Run a query, replacing ``DATABASE_PLACEHOLDER`` with this warehouse's database."""
        return self.spark.sql(query.replace(DATABASE_PLACEHOLDER, f"`{self.database}`"))

    def replace_model(self, name: str, **columns: Sequence) -> DataFrame:
        """Store the parameters of a fitted model as a table with the given columns."""
        return self.replace(
            name, self.spark.createDataFrame(pa.table(columns)).coalesce(1)
        )

    def replace_by_platform(
        self,
        dataset: str,
        df: DataFrame,
        columns: Sequence[str],
        rejected: Column | None = None,
        reject_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Replace ``<platform>_<dataset>`` for all platforms in one pass and one commit.

        Each table exposes ``columns`` and is created even if empty. Rows from unknown platforms
        go to ``other_<dataset>``, and ``rejected`` rows to ``rejected_<dataset>``, which exposes
        ``reject_columns``. Returns the accepted rows, read back from their tables.
        """
        routed_df = df.withColumn("route", route(rejected))
        output_columns = dict.fromkeys(["platform", *columns, *reject_columns, "route"])
        folder = self.versions(dataset).write(
            routed_df.select(*output_columns), partition_by=["route"]
        )
        columns_by_partition = {OTHER_PARTITION: ["platform", *columns]} | {
            name.lower(): columns for name in PLATFORMS
        }
        if rejected is not None:
            columns_by_partition[REJECTED_PARTITION] = reject_columns
        definitions = {}
        for partition, table_columns in columns_by_partition.items():
            self._files.make_folder(f"{folder}/route={partition}")
            schema = StructType(
                [df.schema[column] for column in dict.fromkeys(table_columns)]
            )
            definitions[f"{partition}_{dataset}"] = _build_table_metadata(
                f"{folder}/route={partition}", schema
            )
        self._declare(definitions)
        tables = [self.table(f"{OTHER_PARTITION}_{dataset}")] + [
            self.table(f"{platform.lower()}_{dataset}").withColumn(
                "platform", lit(platform)
            )
            for platform in PLATFORMS
        ]
        return reduce(DataFrame.unionByName, tables)

    def append_by_platform(self, dataset: str, df: DataFrame) -> None:
        """Append rows in one pass to the tables created by ``replace_by_platform``."""
        routed_df = df.withColumn("route", route())
        routed_df.write.mode("append").partitionBy("route").parquet(
            self.versions(dataset).folder()
        )
        for partition in (OTHER_PARTITION, *map(str.lower, PLATFORMS)):
            self.spark.catalog.refreshTable(self._qualified(f"{partition}_{dataset}"))

    def _declarations(self) -> list[int]:
        return sorted(
            int(name) for name in self._files.names(self._catalog) if name.isdigit()
        )

    def _declare(self, definitions: Mapping[str, dict]) -> None:
        for name, definition in definitions.items():
            self._create(name, definition)
        version = max(self._declarations(), default=-1) + 1
        self._files.publish(
            self._catalog, str(version), json.dumps(definitions).encode()
        )

    def _create(self, name: str, definition: dict) -> None:
        if "query" in definition:
            self.sql(
                f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {definition['query']}"
            )
            return
        # The tables are external, so dropping one removes its catalog entry but keeps its files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
        schema = StructType.fromJson(definition["schema"])
        self.spark.catalog.createTable(
            self._qualified(name), definition["path"], "parquet", schema
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def _build_table_metadata(path: str, schema: StructType) -> dict:
    return {"path": path, "schema": schema.jsonValue()}
