"""List the jobs, or run one."""

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from tallyhouse.catalog import Jobs, get_all_jobs
from tallyhouse.session import build_session


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--save", help="new folder in which to save the job's result as Parquet"
    )
    run_parser.add_argument(
        "--master", help="Spark master URL, if not set by spark-submit"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default 20)"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as seed=7; may be repeated",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the CLI with the given jobs, defaulting to all analytics jobs."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    job, options = jobs[args.job], dict(args.set)
    job_params = inspect.signature(job).parameters
    if args.output:
        if "output_dir" not in job_params:
            parser.error(f"{args.job} stores no tables; use --save to keep its result")
        options["output_dir"] = args.output
    if unknown_params := options.keys() - job_params.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown_params))}")

    spark = build_session(args.master)
    result = job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)
