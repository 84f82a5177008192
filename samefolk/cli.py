"""Command line: list the jobs, or run one over a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from samefolk.jobs import AREAS, Job, get_area_jobs
from samefolk.session import build_session
from samefolk.sources.warehouse import WAREHOUSE_SETTING


def main(argv: Sequence[str] | None = None, areas: Sequence[str] = AREAS) -> None:
    """Run the CLI with the jobs from the given areas."""
    jobs = {name: job for area in areas for name, job in get_area_jobs(area).items()}
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    if name == "list":
        _list_jobs(areas)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("samefolk").setLevel(logging.INFO)
    input_dir, warehouse, output = (
        options.pop(key) for key in ("input", "warehouse", "output")
    )
    spark = build_session({WAREHOUSE_SETTING: warehouse} if warehouse else None)
    result = jobs[name](spark, input_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="samefolk", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="list | JOB")
    subparsers.add_parser("list")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, description=_get_job_summary(job))
        subparser.add_argument(
            "input", help="folder with one <table>.parquet per input table"
        )
        subparser.add_argument(
            "--warehouse", help="folder in which stored tables are kept"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; default: show some rows"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.annotation in (str, int):
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=param.annotation,
                    required=required,
                    default=param.default,
                    help=None if required else "default: %(default)s",
                )
    return parser


def _list_jobs(areas: Sequence[str]) -> None:
    for area in areas:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:31}{_get_job_summary(job)}")


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
