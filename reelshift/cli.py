"""Command-line interface: one subcommand per job, with its keyword-only arguments as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelshift.jobs import JOBS, JOB_GROUPS, Job
from reelshift.model import PAYMENT_LEDGER, TARGET_TABLES, Layout
from reelshift.scratch import release_scratch
from reelshift.session import build_session
from reelshift.sources import SourceLike, Target, WithChangeLog, open_source

_SENSITIVE_COLUMN = "password"
# By default, the text format writers trim whitespace and drop microseconds.
_OUTPUT_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelshift").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        release_scratch()
        spark.stop()


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="reelshift",
        description="Run one job on Spark. Add --help to a command to see its options.",
        epilog=_format_job_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        _add_job_options(
            subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    show_parser = subparsers.add_parser(
        "show", help="Print or export a table of the target."
    )
    show_parser.add_argument("table")
    _add_output_options(show_parser)
    compact_parser = subparsers.add_parser(
        "compact", help="Fold in pending changes, and list unused folders."
    )
    for subparser in (show_parser, compact_parser):
        subparser.add_argument(
            "--target", required=True, help="folder of the keyed tables"
        )

    args = parser.parse_args(argv)
    if (job := JOBS.get(args.command)) and not (args.source or args.target):
        source_param = inspect.signature(job).parameters["source"]
        if source_param.default is source_param.empty:
            parser.error("give --source, or --target to run on the migrated tables")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    target = Target(spark, args.target) if args.target else None
    if args.command == "compact":
        for name in target.names():
            target[name].compact()
        print(*target.unused_folders(), sep="\n")
    elif args.command == "show":
        _output_result(target[args.table].read(), args)
    else:
        job = JOBS[args.command]
        options = {
            name: _get_option_value(args, name, default)
            for name, default in _options(job).items()
        }
        if "target" in inspect.signature(job).parameters:
            options["target"] = target
        _output_result(
            job(spark, _resolve_source(spark, args, target), **options), args
        )


def _format_job_overview() -> str:
    lines = []
    for group_name, jobs in JOB_GROUPS.items():
        lines.append(f"\n{group_name}:")
        lines += [
            f"  {job.__name__:<32}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def _resolve_source(
    spark: SparkSession, args: argparse.Namespace, target: Target | None
) -> SourceLike:
    source = args.source or target
    if args.change_log:
        return WithChangeLog(
            open_source(spark, source), open_source(spark, args.change_log)
        )
    return source


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.format(args.format).options(**_OUTPUT_OPTIONS).save(args.output)
    else:
        result_df.drop(_SENSITIVE_COLUMN).show(args.rows, truncate=False)


def _options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _get_option_value(args: argparse.Namespace, name: str, default: object) -> object:
    if dataclasses.is_dataclass(default):
        return type(default)(**{field: getattr(args, field) for field in vars(default)})
    return getattr(args, name)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--source", help="folder of Parquet tables, or a jdbc: address")
    parser.add_argument(
        "--change-log", help="folder with change_log.parquet, if not the source"
    )
    parser.add_argument(
        "--target", help="folder of the keyed tables; without it nothing is kept"
    )
    for name, default in _options(job).items():
        fields = vars(default) if dataclasses.is_dataclass(default) else {name: default}
        for field, value in fields.items():
            _add_option(parser, field, value)
    _add_output_options(parser)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is False:
        parser.add_argument(flag, action="store_true")
        return
    is_list = isinstance(default, tuple)
    values = default if is_list else (default,)
    converters = {date: date.fromisoformat, Layout: target_table, type(None): str}
    default_text = " ".join(
        value.name if isinstance(value, Layout) else str(value) for value in values
    )
    parser.add_argument(
        flag,
        type=converters.get(type(values[0]), type(values[0])),
        nargs="+" if is_list else None,
        default=default,
        help=f"default: {default_text}",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result; else it is printed"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def target_table(name: str) -> Layout:
    for layout in (*TARGET_TABLES, PAYMENT_LEDGER):
        if layout.name == name:
            return layout
    raise ValueError(name)
