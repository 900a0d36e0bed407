"""Run a job or a tool from the command line: ``python -m farelake COMMAND ARGUMENTS [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from farelake.catalog import Job, discover_jobs
from farelake.session import build_session
from farelake.tools import TOOLS

MAX_DISPLAY_ROWS = 50

_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] | None = None) -> None:
    """Run the job named in ``argv`` and write or display its result. ``jobs`` defaults to all tools and jobs."""
    options = vars(
        _build_parser(jobs or (*TOOLS, *discover_jobs().values())).parse_args(argv)
    )
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    result_df = job(build_session(settings=spark_conf), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        _show_result(result_df)


def _show_result(df: DataFrame) -> None:
    """Take the first rows, then sort and print them. One extra row is fetched so Spark reports truncated output."""
    preview_df = df.sparkSession.createDataFrame(
        df.take(MAX_DISPLAY_ROWS + 1), df.schema
    )
    preview_df.sort(df.columns).show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake",
        description="Run a job on the tables in data_dir, or a tool on any dataset.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result-dir",
            help="store the result in this new folder instead of showing it",
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(job=job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each job parameter after the session: optional if it has a default, else positional."""
    for parameter in list(inspect.signature(job, eval_str=True).parameters.values())[
        1:
    ]:
        arg_type = _PARSERS.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


if __name__ == "__main__":
    main()
