"""Command-line interface for the corpus queries: ``python -m reelrank.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm import queries
from reelrank.session import build_session

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "reelrank.llm", description="Prepare a corpus for training a language model."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in _QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet files"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    _QUERIES[args.query](spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
