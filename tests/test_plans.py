"""Test the end-to-end pipelines and the CLI."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from samefolk import cli
from samefolk.jobs import JOBS
from samefolk.plans import queries
from tests.support import (
    run_reference_sql,
    to_tuples,
    normalize_rows,
)


def distances_by_master(folder: str, statement: str) -> dict[str, dict[tuple, float]]:
    """Map each master ID to the minimum distance from its records to each embedded profile."""
    rows = [
        row
        for row in to_tuples(run_reference_sql(folder, statement))
        if any(row[-1] or ())
    ]
    profiles = [row[:6] for row in rows]
    normalized = normalize_rows(r[-1] for r in rows)
    indices_by_master = {}
    for i, profile in enumerate(profiles):
        indices_by_master.setdefault(
            hashlib.md5("".join(profile[1:]).encode()).hexdigest(), []
        ).append(i)
    return {
        master_id: dict(
            zip(
                profiles,
                np.abs(np.round(1 - normalized[indices] @ normalized.T, 9)).min(axis=0),
            )
        )
        for master_id, indices in indices_by_master.items()
    }


def expected_winners(distances: dict[tuple, float]) -> list[tuple]:
    farthest_first = sorted(
        distances, key=lambda profile: (distances[profile], profile), reverse=True
    )
    return sorted({profile[0]: profile for profile in farthest_first}.values())


def expected_grade(distances: list[float]) -> tuple:
    count = len(distances)
    mean = float(np.mean(distances))
    is_high = count >= 3 and mean < 0.2
    is_medium = count >= 2 and mean < 0.3
    return count, mean, "High" if is_high else "Medium" if is_medium else "Low"


def test_cli_and_docs_list_every_job(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    assert set(JOBS) <= set(
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().split("`")
    )
