"""Run a named corpus query on a folder of tables, and write its result to a new Parquet folder."""

import inspect
from argparse import ArgumentParser

from wattmill.llm import queries
from wattmill.session import build_session


def main() -> None:
    parser = ArgumentParser(prog="python -m wattmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in queries.QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args()
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
