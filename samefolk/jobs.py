"""Job registry, built from the public functions in each area's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "ingest",
    "profiles",
    "embedding",
    "matching",
    "resolution",
    "quality",
    "evaluation",
    "learning",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs keyed by name, in definition order."""
    module = import_module(f"samefolk.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
