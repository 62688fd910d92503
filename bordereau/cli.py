"""CLI with one subcommand per report, job, model and stream. Options are derived from function signatures."""

import argparse
import inspect
import logging
import os
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bordereau.commands import COMMANDS
from bordereau.functions.dates import DEFAULT_ZONE, Months, to_epoch_millis
from bordereau.session import build_session
from bordereau.sources.csv_files import write_csv
from bordereau.sources.database import Database, read_database
from bordereau.sources.extract import read_extract, stream_extract_table
from bordereau.sources.files import IncompleteOutputError, replace_parquet
from bordereau.sources.mart import Mart, read_catalog, read_tables
from bordereau.sources.publishing import OutputCheckError
from bordereau.sources.schemas import SchemaError
from bordereau.sources.scratch import temporary_tables
from bordereau.streaming.live_table import LiveTable

_TIMESTAMP_PARAMS = {
    "as_of",
    "start",
    "end",
    "known_at",
    "train_before",
    "through",
    "cutoff",
}
_SECRET_ENV_VAR = "BORDEREAU_SECRET"

# Maps each streaming job input parameter to its source table in the extract.
_STREAM_SOURCE_TABLES = {
    "postings": "financial_transaction",
    "segments": "peril_characteristics",
    "versions": "claim_version",
    "modifications": "policy_modification",
    "invoices": "invoice",
    "payments": "invoice_payment",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result. Exit with status 1 if an input or output is invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bordereau").setLevel(logging.INFO)
    try:
        _run_command(args)
    except (
        FileExistsError,
        FileNotFoundError,
        IncompleteOutputError,
        OutputCheckError,
        SchemaError,
    ) as exc:
        parser.exit(1, f"bordereau {args.command}: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="bordereau", description="Insurance reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        _add_options(subparser, command)
    return parser


def _run_command(args: argparse.Namespace) -> None:
    command = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(
        f"bordereau {args.command}"
    )
    with temporary_tables():
        result = command(
            **{
                name: _resolve_argument(name, args, spark)
                for name in inspect.signature(command).parameters
            }
        )
        if not isinstance(result, LiveTable):
            _output_result(result, args)
        elif args.every:
            result.start(processingTime=args.every).awaitTermination()
        else:
            _run_stream(result, args)


def _run_stream(stream: LiveTable, args: argparse.Namespace) -> None:
    stream.catch_up()
    if args.compact:
        stream.table.compact()
    if args.superseded:
        print(*stream.table.superseded(with_markers=True), sep="\n")
    else:
        _output_result(stream.read(), args)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parameters = inspect.signature(command, eval_str=True).parameters
    if parameters.keys() & _STREAM_SOURCE_TABLES:
        parser.add_argument(
            "--extract",
            metavar="FOLDER",
            required=True,
            help="the extract in which files arrive",
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, e.g. '1 minute'; else catch up and stop",
        )
        parser.add_argument(
            "--compact",
            action="store_true",
            help="after catching up, merge the table into one part",
        )
        parser.add_argument(
            "--superseded",
            action="store_true",
            help="after catching up, list what may be deleted",
        )
    elif "mart" in parameters:
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--extract", metavar="FOLDER", help="read the mart from an extract"
        )
        source.add_argument(
            "--tables",
            metavar="FOLDER",
            help="read the mart from one Parquet folder per table",
        )
        source.add_argument(
            "--catalog", metavar="NAMESPACE", help="read the mart from Spark's catalog"
        )
        source.add_argument(
            "--database",
            action="store_true",
            help="read the mart from $BORDEREAU_DB_URL",
        )
    if parameters.keys() & {"mart", "database"}:
        parser.add_argument(
            "--connections",
            type=int,
            default=8,
            help="database connections per table (default 8)",
        )
    if "secret" in parameters:
        parser.epilog = f"The secret is read from ${_SECRET_ENV_VAR}, since other users can see a command line."
    for name, parameter in parameters.items():
        if name not in {
            "spark",
            "mart",
            "database",
            "secret",
            "tz",
            *_STREAM_SOURCE_TABLES,
        }:
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_get_option_kwargs(parameter)
            )
    parser.add_argument(
        "--tz",
        default=DEFAULT_ZONE,
        help=f"zone of dates (default --tz={DEFAULT_ZONE})",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result there instead of showing its start",
    )
    parser.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="of --save (default csv)",
    )


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default %(default)s"}
    if parameter.name in _TIMESTAMP_PARAMS:
        return kwargs | {
            "metavar": "WHEN",
            "help": "an ISO date or time, or epoch milliseconds",
        }
    if parameter.annotation is Months:
        return kwargs | {"nargs": 2, "metavar": ("FIRST", "LAST"), "help": "as yyyy-MM"}
    if parameter.annotation in (Sequence[str], Sequence[str] | None):
        return kwargs | {"nargs": "+"}
    return kwargs | {
        "type": parameter.annotation if parameter.annotation in (int, float) else str
    }


def _resolve_argument(name: str, args: argparse.Namespace, spark: SparkSession):
    if name == "spark":
        return spark
    if name == "mart":
        return _open_mart(args, spark)
    if name == "database":
        return Database.from_environment(pieces=args.connections)
    if name == "secret":
        return os.environ.get(_SECRET_ENV_VAR) or sys.exit(
            f"bordereau {args.command}: set ${_SECRET_ENV_VAR}"
        )
    if name in _STREAM_SOURCE_TABLES:
        return stream_extract_table(spark, args.extract, _STREAM_SOURCE_TABLES[name])
    value = getattr(args, name)
    if name in _TIMESTAMP_PARAMS and value is not None:
        # Values of up to eight digits are parsed as dates (e.g. 20221122), not epoch milliseconds.
        return (
            int(value)
            if re.fullmatch(r"-?\d{9,}", value)
            else to_epoch_millis(value, args.tz)
        )
    return Months.between(*value, args.tz) if name == "months" else value


def _open_mart(args: argparse.Namespace, spark: SparkSession) -> Mart:
    if args.extract:
        return read_extract(spark, args.extract)
    if args.tables:
        return read_tables(spark, args.tables)
    if args.catalog:
        return read_catalog(spark, args.catalog)
    return read_database(spark, Database.from_environment(pieces=args.connections))


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        df.show(truncate=40)
    elif args.format == "csv":
        write_csv(df, args.save)
    else:
        replace_parquet(df, args.save)
