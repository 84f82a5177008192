"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from samefolk.session import build_session
from samefolk.sources.inputs import SCHEMAS
from samefolk.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import TIGHT_LIMITS, settings, write_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of realistic input tables with a few hundred profiles."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small input tables with ties, duplicates, nulls, hot keys and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def tight(spark, awkward):
    """Yield the edge-case input directory with ``TIGHT_LIMITS`` applied to the session."""
    with settings(spark, TIGHT_LIMITS):
        yield awkward


@pytest.fixture
def folder(request):
    """Resolve the input directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), "under_test")
