"""Run one corpus query on a dataset directory and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from tallywell.catalogue import public_functions, summary
from tallywell.llm import queries
from tallywell.session import build_session
from tallywell.sources.lake import replace_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="tallywell.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in public_functions(queries).items():
        help_text = summary(query).replace("%", "%%")
        subparser = subparsers.add_parser(name.replace("_", "-"), help=help_text)
        subparser.add_argument("--data", required=True, help="dataset folder")
        subparser.add_argument(
            "--output", required=True, help="Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    replace_parquet(args.query(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
