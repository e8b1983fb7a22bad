"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlytics.cli import batch, streams
from playlytics.cli.arguments import add_command, call_command
from playlytics.session import build_session
from playlytics.sources.tables import open_table
from playlytics.streaming.runner import await_and_log_late_rows

_MAX_DISPLAY_ROWS = 100


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all batch and streaming commands."""
    parser = argparse.ArgumentParser(
        prog="playlytics", description="Listening analytics for a music service."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        subparser = add_command(subparsers, command)
        if command.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                help=f"a table to replace, instead of showing {_MAX_DISPLAY_ROWS} rows",
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion, then write or display any DataFrame it returns."""
    result = call_command(spark, args)
    if isinstance(result, StreamingQuery):
        await_and_log_late_rows(result)
    elif isinstance(result, DataFrame) and args.output:
        open_table(spark, args.output).replace(result)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Configure job logging and run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlytics").setLevel(logging.INFO)
    with build_session(f"playlytics {args.command.__name__}") as spark:
        run(spark, args)
