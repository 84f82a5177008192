"""Load JSON lines into typed tables and quarantine lines that fail schema validation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_substr, struct, when

from samefolk.functions.strict_json import Member, has_other_keys, with_members
from samefolk.ingest.tables import LAYOUTS
from samefolk.model import PLATFORMS
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

REJECT_COLUMNS = ("line_id", "platform", "status", "line")
# ISO timestamp without a time zone. Calendar date validation is left to the cast.
ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"


def judge(lines: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Parse and validate JSON lines against ``schema``, adding ``status`` and typed columns.

    Valid rows have status ``loaded``. Rejected rows (``malformed``, ``unknown_field`` or
    ``bad_type``) have null typed columns and are the only ones to retain the raw ``line``. A
    platform field in the JSON is validated, but the output uses the row's ``platform`` column.
    """
    members = {name: Member(name) for name in schema}
    typed = struct(
        *(
            _cast_or_null(members[name], dtype).alias(name)
            for name, dtype in schema.items()
        )
    )
    type_checks = (
        members[name].is_null() | col("typed")[name].isNotNull() for name in schema
    )
    status = (
        when(col("members").isNull(), "malformed")
        .when(has_other_keys(list(schema)), "unknown_field")
        .when(reduce(and_, type_checks), "loaded")
        .otherwise("bad_type")
    )
    is_valid = col("status") == "loaded"
    values = [
        when(is_valid, col("typed")[name]).alias(name)
        for name in _value_columns(schema)
    ]
    rejected_line = when(~is_valid, col("line")).alias("line")
    return (
        with_members(lines, col("line"))
        .withColumn("typed", typed)
        .withColumn("status", status)
        .select("line_id", "platform", "status", *values, rejected_line)
    )


def load(warehouse: Warehouse, lines: DataFrame, kind: str) -> DataFrame:
    """Overwrite the ``kind`` tables and ``rejected_<kind>``, and return loaded and rejected rows.

    Stored rows retain ``line_id`` for lineage back to the source line.
    """
    schema = LAYOUTS[kind]
    loaded = warehouse.replace_by_platform(
        kind,
        judge(lines.filter(col("kind") == kind).distinct(), schema),
        [*schema, "line_id"],
        rejected=col("status") != "loaded",
        reject_columns=REJECT_COLUMNS,
    )
    return (
        loaded.withColumn("status", lit("loaded"))
        .unionByName(warehouse.table(f"rejected_{kind}"), allowMissingColumns=True)
        .select("line_id", "platform", "status", *_value_columns(schema))
    )


def append(warehouse: Warehouse, lines: DataFrame, kind: str) -> None:
    """Append valid ``kind`` lines to the five platform tables and overwrite ``rejected_<kind>``."""
    parsed = checkpoint(
        judge(lines.filter(col("kind") == kind).distinct(), LAYOUTS[kind])
    )
    is_valid = col("status") == "loaded"
    warehouse.replace(
        f"rejected_{kind}", parsed.filter(~is_valid).select(*REJECT_COLUMNS)
    )
    valid = parsed.filter(is_valid & col("platform").isin(*PLATFORMS))
    warehouse.append_by_platform(
        kind, valid.select("platform", *_value_columns(LAYOUTS[kind]))
    )


def _value_columns(schema: dict[str, str]) -> list[str]:
    return [name for name in schema if name != "platform"]


def _cast_or_null(member: Member, dtype: str) -> Column:
    """Cast a JSON member to ``dtype``, returning null if it is not a valid value of that type."""
    if dtype == "bigint":
        return member.integer()
    text = when(member.is_string(), member.text())
    return (
        text
        if dtype == "string"
        else regexp_substr(text, lit(ISO_TIME)).try_cast(dtype)
    )
