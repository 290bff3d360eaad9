"""Command-line interface: ``python -m edgewise JOB ARGUMENTS``.

A job's required parameters become positional arguments, and those with defaults become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.catalog import all_jobs

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="edgewise", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = (
                parameter.annotation if parameter.annotation in (int, float) else str
            )
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one of `jobs` (default: the graph jobs) in a ``spark-submit`` or local session."""
    args = vars(build_parser(jobs or all_jobs()).parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    logging.basicConfig()
    logging.getLogger("edgewise").setLevel(logging.INFO)
    result = job(SparkSession.builder.appName(job.__name__).getOrCreate(), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
