"""Command-line interface: ``python -m meterline JOB SOURCE [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from meterline import settings
from meterline.catalog import Job, jobs
from meterline.errors import MeterlineError
from meterline.session import session_builder
from meterline.sources.stored_table import write_table
from meterline.sources.streams import Pace


def _accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterline",
        description="Clean taxi trips, chart fares and model them, on Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            help="folder of input tables, or the trips themselves as a .parquet path",
        )
        subparser.add_argument("--output", help="folder to store the results in")
        subparser.add_argument(
            "--rows",
            type=int,
            default=settings.PREVIEW_ROWS,
            help="result rows to print",
        )
        subparser.add_argument(
            "--web-ui", action="store_true", help="serve Spark's web page"
        )
        if _accepts_parameter(job, "model"):
            subparser.add_argument(
                "--model", help="folder of the tuned model, trained if absent"
            )
        if _accepts_parameter(job, "start"):
            subparser.add_argument(
                "--start", type=date.fromisoformat, help="first day, YYYY-MM-DD"
            )
        if _accepts_parameter(job, "pace"):
            _add_rate_limit_options(subparser)
    return parser


def _add_rate_limit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running and poll at this interval, e.g. '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print a preview of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    job = args.job
    option_names = (
        name for name in ("output", "model", "start") if _accepts_parameter(job, name)
    )
    options = {name: value for name in option_names if (value := vars(args)[name])}
    if _accepts_parameter(job, "pace"):
        options["pace"] = Pace(args.every, args.files_per_batch)

    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("meterline").setLevel(logging.INFO)
    spark = session_builder(f"meterline {job.__name__}", args.web_ui).getOrCreate()
    try:
        result_df = job(spark, args.source, **options)
        if args.output and "output" not in options:
            result_df = write_table(result_df, f"{args.output}/{job.__name__}")
        result_df.show(args.rows, truncate=False)
    except MeterlineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
