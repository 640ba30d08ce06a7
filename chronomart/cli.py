"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronomart.discovery import Job, discover_all_jobs
from chronomart.errors import LoadError
from chronomart.session import create_local_session
from chronomart.sources.views import register_views


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one of ``jobs`` (the warehouse jobs by default). Return 1 if the job raises ``LoadError``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, cores, output_dir, show_rows = (
        options.pop(name) for name in ("job", "local", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chronomart").setLevel(logging.INFO)
    spark = create_local_session(cores) if cores else SparkSession.builder.getOrCreate()
    try:
        result_df = job(spark, **options)
    except LoadError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(show_rows, truncate=60)
    return 0


def sql(
    spark: SparkSession, source_dir: str, query: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a Spark SQL query with each source and warehouse table registered as a view of the same name."""
    register_views(spark, source_dir, warehouse_dir)
    return spark.sql(query)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chronomart", description="Dimensional and fact modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or {**discover_all_jobs(), "sql": sql}).items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to, instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine alone"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if name == "spark":
            continue
        flag = f"--{name.replace('_', '-')}"
        # Unwrap `X | None` or `Sequence[X]` to `X`.
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is parameter.empty:
            subparser.add_argument(flag, required=True)
        elif arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            subparser.add_argument(
                flag,
                type=date.fromisoformat if arg_type is date else arg_type,
                nargs=(
                    "+" if typing.get_origin(parameter.annotation) is Sequence else None
                ),
                default=parameter.default,
                help="default: %(default)s" if parameter.default else None,
            )
