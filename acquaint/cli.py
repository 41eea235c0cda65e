"""Command-line interface. Each report is a subcommand with its keyword-only arguments as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import chain
from typing import get_args

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from acquaint.catalog import REPORTS_BY_TOPIC
from acquaint.plans.profiling.table_diff import diff_tables
from acquaint.session import build_session
from acquaint.sources.commits import CommitLog
from acquaint.sources.formats import LOSSLESS_CSV, PARQUET
from acquaint.sources.workspace import tidy_step
from acquaint.sql.runner import ScriptError, run_query, run_script

FORMATS = {"parquet": PARQUET, "csv": LOSSLESS_CSV}
PARAMETER_TYPES = {
    "text": str,
    "int": int,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    topics: Mapping[str, Sequence[Callable]] = REPORTS_BY_TOPIC,
) -> int:
    """Run a command and return its exit code. ``topics`` maps each topic to its reports."""
    args = _build_parser(chain.from_iterable(topics.values())).parse_args(argv)
    if args.command == "list":
        for topic, reports in topics.items():
            print(
                topic,
                *[f"  {r.__name__:<26} {_get_report_summary(r)}" for r in reports],
                sep="\n",
            )
        return 0
    _set_up_logging()
    spark = spark or build_session(args.master, dict(args.conf))
    try:
        if args.command == "folders":
            _print_paths(CommitLog(spark, args.table_dir), args.unused)
        else:
            with tidy_step(spark):
                _save_or_show(_run_report(spark, args), args)
    except (ValueError, OSError, ScriptError, PySparkException) as error:
        print(f"acquaint: {error}", file=sys.stderr)
        return 1
    return 0


def _set_up_logging() -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("acquaint").setLevel(logging.INFO)
    # These loggers would repeat every error as a JSON record with its Java stack trace.
    for name in ("SQLQueryContextLogger", "DataFrameQueryContextLogger"):
        PySparkLogger.getLogger(name).disabled = True


def _print_paths(commit_log: CommitLog, unused: bool) -> None:
    if commit_log.commit().version == 0:
        raise ValueError(f"{commit_log.root.path} holds no stored table")
    for path in commit_log.unused_paths() if unused else commit_log.paths():
        print(path)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "sql":
        return run_query(spark, args.data_dir, args.query, dict(args.param))
    if args.command == "script":
        return run_script(spark, args.data_dir, args.file, dict(args.param))
    if args.command == "diff":
        old_df = spark.read.parquet(args.old)
        new_df = spark.read.parquet(args.new)
        return diff_tables(old_df, new_df, args.key, args.columns)
    report = args.report
    kwargs = {}
    for param in _get_keyword_params(report):
        value = getattr(args, param.name)
        kwargs[param.name] = (
            dict(value) if isinstance(param.default, Mapping) else value
        )
    return report(spark, args.data_dir, **kwargs)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        file_format = FORMATS[args.format]
        df.write.save(args.save, file_format.name, **file_format.write_options)
    else:
        df.show(args.show, truncate=False)


def _build_parser(reports: Iterable[Callable]) -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    spark_parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    output_parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="DIR", help="write all rows to this new folder instead"
    )
    output_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="for --save"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    common_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    sql_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    sql_parser.add_argument(
        "--param",
        type=_sql_parameter,
        action="append",
        default=[],
        metavar="NAME[:TYPE]=VALUE",
        help=f"the value of :NAME; TYPE is one of {', '.join(PARAMETER_TYPES)}",
    )

    parser = argparse.ArgumentParser(
        "acquaint", description="Get to know a business's tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the reports and jobs by topic.")
    subparsers.add_parser(
        "sql", parents=[sql_parser], help="Run a SQL query."
    ).add_argument("query")
    subparsers.add_parser(
        "script", parents=[sql_parser], help="Run a SQL file."
    ).add_argument("file")
    diff_parser = subparsers.add_parser(
        "diff", parents=[output_parser], help="Compare two Parquet tables by key."
    )
    diff_parser.add_argument("old")
    diff_parser.add_argument("new")
    diff_parser.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
    diff_parser.add_argument(
        "--columns", nargs="+", default=[], metavar="COLUMN", help="default: all"
    )
    folders_parser = subparsers.add_parser(
        "folders", parents=[spark_parser], help="Locate a stored table."
    )
    folders_parser.add_argument(
        "table_dir", help="the folder with the table's data/ and commits/"
    )
    folders_parser.add_argument(
        "--unused", action="store_true", help="list what may be removed instead"
    )
    for report in reports:
        report_parser = subparsers.add_parser(
            report.__name__,
            parents=[common_parser],
            help=_get_report_summary(report),
            description=inspect.getdoc(report),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        report_parser.set_defaults(report=report)
        for param in _get_keyword_params(report):
            report_parser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_argument_kwargs(param)
            )
    return parser


def _get_report_summary(report: Callable) -> str:
    return inspect.getdoc(report).splitlines()[0]


def _get_keyword_params(report: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(report).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _build_argument_kwargs(param: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs for a report's keyword-only parameter."""
    if param.name == "output_dir":
        return {
            "required": True,
            "metavar": "DIR",
            "help": "where the job keeps its tables",
        }
    base_kwargs = {"default": param.default, "help": "default: %(default)s"}
    if isinstance(param.default, bool):
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if isinstance(param.default, Mapping):
        return {**base_kwargs, "nargs": "+", "type": _pair, "metavar": "FROM=TO"}
    if isinstance(param.default, tuple):
        return {**base_kwargs, "nargs": "+"}
    first_type, *_ = get_args(param.annotation) or [param.annotation]
    return {**base_kwargs, "type": first_type}


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _sql_parameter(text: str) -> tuple[str, object]:
    declaration, value = _pair(text)
    name, _, type_name = declaration.partition(":")
    try:
        return name, PARAMETER_TYPES[type_name or "text"](value)
    except (KeyError, ValueError, ArithmeticError):
        raise argparse.ArgumentTypeError(
            f"{value!r} cannot be read as {type_name}"
        ) from None
