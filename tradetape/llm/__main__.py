"""Run one of the ready-made corpus queries on a data folder."""

import argparse

from tradetape.catalog import discover_queries
from tradetape.session import build_session


def main() -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    queries = discover_queries(["tradetape.llm.queries"])
    parser = argparse.ArgumentParser(
        prog="python -m tradetape.llm", description=__doc__
    )
    parser.add_argument("name", choices=list(queries))
    parser.add_argument("data", help="folder of input tables")
    parser.add_argument("--save", help="new folder for the whole result")
    args = parser.parse_args()
    result = queries[args.name](build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
