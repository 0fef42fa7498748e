"""Command-line interface for running a text operator on a data directory."""

import argparse
from collections.abc import Sequence

from tillsight.queries import discover_queries
from tillsight.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write or print its result."""
    queries = discover_queries(["tillsight.llm"])
    query_help = "\n".join(
        f"  {name:24}{query.__doc__}" for name, query in sorted(queries.items())
    )
    parser = argparse.ArgumentParser(
        prog="python -m tillsight.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="QUERY")
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <table>.parquet",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are printed",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    options = parser.parse_args(argv)

    result = queries[options.query](build_session(options.master), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
