"""Ingestion jobs. Each reads from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.ingest import lines
from samefolk.model import POST_FIELDS
from samefolk.sources.inputs import read_repartitioned, read_table, read_tables
from samefolk.sources.warehouse import Warehouse


def load_dimension_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load JSON profile lines into the dimension tables and return each line's load status."""
    warehouse = Warehouse.for_job(spark, "load_dimension_rows")
    return lines.load(
        warehouse, read_repartitioned(spark, sf_dir, "load_lines"), "dimension"
    )


def load_fact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load JSON post lines into the fact tables and return each line's load status."""
    warehouse = Warehouse.for_job(spark, "load_fact_rows")
    return lines.load(
        warehouse, read_repartitioned(spark, sf_dir, "load_lines"), "fact"
    )
