"""Command-line interface: run one corpus job on the tables in a directory and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelshift.llm.jobs import JOBS
from reelshift.scratch import release_scratch
from reelshift.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments. Each job is a subcommand, with its keyword-only arguments as options."""
    parser = argparse.ArgumentParser(
        prog="python -m reelshift.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("folder", help="folder of the Parquet tables to read")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        for option, default in (job.__kwdefaults__ or {}).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(default) if isinstance(default, int | float) else str,
                nargs="*" if isinstance(default, tuple) else None,
                default=default,
                help=f"default: {default}",
            )
    return parser.parse_args(argv)


def run(
    spark: SparkSession, job: str, folder: str, output: str, **options: object
) -> None:
    JOBS[job](spark, folder, **options).write.parquet(output)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session() as session:
        try:
            run(session, **vars(arguments))
        finally:
            release_scratch()
