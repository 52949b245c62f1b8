"""The command line: list the jobs, describe one, or run one."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from tallyhouse.jobs.catalog import get_all_jobs
from tallyhouse.jobs.common import Job
from tallyhouse.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse arguments and run the requested command. ``jobs`` defaults to the job catalog."""
    jobs = get_all_jobs() if jobs is None else jobs
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]))
        for name, default in _get_parameter_defaults(jobs[args.job]).items():
            print(f"  --set {name}={default}")
    else:
        try:
            parameters = _parse_parameters(jobs[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
        _run_job(jobs[args.job], args, parameters)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its parameters"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--result", help="write the result to this new path instead of showing it"
    )
    run_parser.add_argument(
        "--explain", action="store_true", help="print the result's physical plan"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _run_job(job: Job, args: argparse.Namespace, parameters: dict[str, Any]) -> None:
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(job.__name__), args.data_dir, **parameters)
    if args.explain:
        result.explain("formatted")
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` pairs, converting each value to the type of its parameter's default."""
    defaults = _get_parameter_defaults(job)
    parameters = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has the parameters {list(defaults)}, not {name}"
            )
        parameters[name] = _parse_as_default_type(defaults[name], raw_value)
    return parameters


def _parse_as_default_type(default: Any, raw_value: str) -> Any:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    return raw_value if default is None else type(default)(raw_value)
