"""Versioned outputs with atomic commits.

Each write goes to a new folder and becomes visible only once a commit marker points to it. As a
result, a failed job leaves the last committed version readable, a job can read the table it is
replacing, and nothing is ever overwritten or deleted.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samefolk.sources.files import HadoopFileSystem

# By default, Parquet first checks row group size after 100 rows, and Spark decodes up to a whole
# group at once. Nested rows can be arbitrarily large, so check after each row to keep groups small.
# These tables are also by far the largest and contain repetitive text, so use stronger compression.
NESTED_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class VersionedOutput:
    """Reads and writes the committed versions of a dataset under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark, root)
        self._root = self._files.root
        self._markers = f"{self._root}/_commits"
        self._known: dict[int, dict] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            int(name) for name in self._files.names(self._markers) if name.isdigit()
        )

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Commit ``df`` as ``version`` (default: the next version) and return its path."""
        folder_name = uuid4().hex
        options = (
            NESTED_ROW_OPTIONS if "array<struct" in df.schema.simpleString() else {}
        )
        df.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self._root}/{folder_name}"
        )
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        marker = json.dumps({"folder": folder_name, "schema": df.schema.jsonValue()})
        self._files.publish(self._markers, str(version), marker.encode())
        return f"{self._root}/{folder_name}"

    def folder(self, version: int | None = None) -> str:
        """Return the path of a version (default: the latest)."""
        return f"{self._root}/{self._marker(version)['folder']}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: the latest)."""
        marker = self._marker(version)
        reader = self._spark.read.schema(StructType.fromJson(marker["schema"]))
        return reader.parquet(f"{self._root}/{marker['folder']}")

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the latest, for cleanup by a retention job."""
        return [self.folder(version) for version in self.numbers()[:-1]]

    def _marker(self, version: int | None) -> dict:
        if version is None:
            version = max(self.numbers(), default=None)
        if version is None:
            raise FileNotFoundError(f"nothing has been stored in {self._root}")
        if version not in self._known:
            self._known[version] = json.loads(
                self._files.read_text(f"{self._markers}/{version}")
            )
        return self._known[version]
