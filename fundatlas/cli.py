"""The command line: ``python -m fundatlas JOB --data-dir FOLDER [--output-dir FOLDER]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from fundatlas.catalog import Job, all_jobs
from fundatlas.session import build_session
from fundatlas.sources.sinks import write_csv, write_table
from fundatlas.workspace import scratch_space


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _get_job_parameters(job_func: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and the data directory."""
    return list(inspect.signature(job_func).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job_func: Job) -> None:
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")
    for parameter in _get_job_parameters(job_func):
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "output_dir":
            parser.add_argument(
                flag, required=True, help="the folder for the job's files"
            )
        elif isinstance(default, Mapping):
            parser.add_argument(
                flag, nargs="+", type=_parse_key_value, metavar="NAME=VALUE"
            )
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="+", help=f"default: {' '.join(default)}")
        else:
            parser.add_argument(
                flag,
                type=int if isinstance(default, int) else str,
                help=f"default: {default}",
            )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet",
        metavar="FOLDER",
        help="write the result here instead of showing it",
    )
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="write the result here instead of showing it"
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="fundatlas", description="Prepare and audit funding portfolios."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in jobs.items():
        description = inspect.getdoc(job_func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job_func
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, show or write its result, and delete its intermediate tables.

    ``jobs`` defaults to all jobs in the catalog.
    """
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    job_kwargs = {}
    for parameter in _get_job_parameters(jobs[args.job]):
        value = getattr(args, parameter.name)
        if value is not None:
            job_kwargs[parameter.name] = (
                type(parameter.default)(value) if isinstance(value, list) else value
            )

    spark = build_session(args.master)
    with scratch_space(spark):
        result_df = jobs[args.job](spark, args.data_dir, **job_kwargs)
        if args.to_parquet:
            write_table(result_df, args.to_parquet)
        elif args.to_csv:
            write_csv(result_df, args.to_csv)
        else:
            result_df.show(truncate=40)
