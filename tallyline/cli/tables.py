"""General-purpose subcommands that are not tied to a specific feed."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyline.cli import common
from tallyline.cli.common import RESULT_OPTION, CommandRegistry, positional, required
from tallyline.operators.compare import KeyedTable, compare
from tallyline.plans.catalog import QUERIES

commands = CommandRegistry()


@commands.add(
    required(
        "--source", "Parquet path or catalog table, such as catalog.database.name"
    ),
    required("--source-key", "key column of the source"),
    required("--target", "Parquet path or catalog table"),
    required("--target-key", "key column of the target"),
    RESULT_OPTION,
)
def compare_tables(spark: SparkSession, args: Namespace) -> None:
    """Compare two tables and report column-level parity."""
    source = KeyedTable.open(spark, args.source, args.source_key)
    target = KeyedTable.open(spark, args.target, args.target_key)
    common.write_or_show(compare(source, target), args.output)


@commands.add(
    positional("name", "one of %(choices)s", choices=QUERIES),
    required("--data", "folder that holds each table as <name>.parquet"),
    RESULT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    common.write_or_show(QUERIES[args.name](spark, args.data), args.output)
