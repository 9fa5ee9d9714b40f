"""CLI for running a corpus query on a data directory: `python -m deskfunnel.llm QUERY DATA OUT`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from deskfunnel.llm import queries
from deskfunnel.session import build_session
from deskfunnel.sources.scratch import temporary_working_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, write its result as Parquet, and clean up temporary files."""
    parser = ArgumentParser(
        "deskfunnel.llm", description="Run one operator on a whole corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data", help="folder that holds the tables as NAME.parquet"
            )
            subparser.add_argument("out", help="new folder for the result")
            subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_working_space(spark):
        args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
