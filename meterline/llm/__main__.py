"""Command-line interface: ``python -m meterline.llm JOB SOURCE OUTPUT``."""

import argparse
import sys
from collections.abc import Sequence

from meterline.errors import MeterlineError, OutputError
from meterline.llm.jobs import JOBS
from meterline.session import session_builder
from meterline.sources import files


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, write its result as Parquet and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m meterline.llm",
        description="Prepare text for training, on Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        summary = job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder of input tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)

    spark = session_builder(f"meterline {args.job.__name__}").getOrCreate()
    try:
        if files.exists(spark, args.output):
            raise OutputError(f"{args.output} exists already; name a new folder")
        args.job(spark, args.source).write.parquet(args.output)
    except MeterlineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
