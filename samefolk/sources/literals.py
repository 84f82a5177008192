"""Small DataFrames built from literal values."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Embed rows in the query plan. A DataFrame built from a list would run Python tasks when read."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
