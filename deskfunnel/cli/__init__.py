"""Command-line interface. Each command runs one job; see `deskfunnel COMMAND --help`."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.errors import AnalysisException

from deskfunnel.cli.commands import COMMANDS
from deskfunnel.cli.options import Run, UsageError, add_options
from deskfunnel.sources.directory import IncompleteFetchError
from deskfunnel.sources.quarantine import RejectedInputError

_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(
        "deskfunnel", description="Load and analyse an order audit log."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.action.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        add_options(subparser, command.required, command.optional)
        subparser.set_defaults(action=command.action)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskfunnel").setLevel(logging.INFO)
    try:
        with ExitStack() as exit_stack:
            options.action(Run(options, exit_stack))
    except UsageError as error:
        parser.error(str(error))
    except (
        FileExistsError,
        FileNotFoundError,
        IncompleteFetchError,
        RejectedInputError,
    ) as error:
        raise SystemExit(f"deskfunnel: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_CLASSES:
            raise
        raise SystemExit(f"deskfunnel: {error}") from error
