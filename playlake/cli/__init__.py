"""Runs playlake's jobs from a shell or a scheduler."""

import argparse
import logging
import sys
from collections.abc import Sequence

from playlake.cli import batches, streams
from playlake.session import build_session
from playlake.sources.enforcement import SchemaMismatchError
from playlake.sources.table import WriteConflictError

# Expected errors with self-explanatory messages, reported without a traceback.
_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    SchemaMismatchError,
    WriteConflictError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batches.COMMANDS):
        command.describe(
            subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s", stream=sys.stderr)
    logging.getLogger("playlake").setLevel(logging.INFO)
    spark = build_session(
        f"playlake {args.command}", delta=vars(args).get("format") == "delta"
    )
    try:
        args.run(spark, args)
    except _USER_ERRORS as error:
        sys.exit(f"playlake {args.command}: {error}")
