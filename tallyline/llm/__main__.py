"""Run one of the named document queries over a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyline.cli.common import write_or_show
from tallyline.llm import queries
from tallyline.session import build_session

QUERIES = (
    queries.personal_data,
    queries.host_quality,
    queries.backoff_scores,
    queries.shuffled_shards,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.document_licenses,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line, and print or write its result."""
    parser = argparse.ArgumentParser(prog="tallyline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data",
            required=True,
            help="folder that holds documents.parquet and benchmark.parquet",
        )
        command.add_argument(
            "--output",
            help="Parquet path or catalog table to replace, instead of printing",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyline {args.query.__name__}"
    )
    write_or_show(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
