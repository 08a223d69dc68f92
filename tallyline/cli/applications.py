"""Subcommands for the two replicas of the application table."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyline.applications import jobs
from tallyline.applications.copies import (
    ATTRIBUTES,
    EXPORT_SEPARATORS,
    JOIN_KEY,
    SIDES,
    ReplicaPair,
)
from tallyline.cli import common
from tallyline.cli.common import (
    OUTPUT_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    optional,
    required,
    boolean_flag,
)
from tallyline.operators.summaries import verdict_counts
from tallyline.sources.tables import Layer, read_table
from tallyline.streaming.reconciliation import StreamingReconciliation
from tallyline.streaming.runner import stream_table

commands = CommandRegistry()

_COPIES = (
    required("--gcp", "Parquet path or catalog table of the cloud copy"),
    required("--local", "Parquet path or catalog table of the local copy"),
)
_PUBLISHED = (
    required("--validation", "qualified name of the table of all reconciled rows"),
    required("--errors", "qualified name of the table of inconsistent rows"),
)
_STRICT = boolean_flag("--strict", "fail on a number that cannot be converted")


@commands.add(
    required("--gcp", "CSV files of the cloud copy"),
    required("--local", "CSV files of the local copy"),
    optional(
        "--gcp-separator",
        "field separator of the cloud copy",
        default=EXPORT_SEPARATORS["gcp"],
    ),
    optional(
        "--local-separator",
        "field separator of the local copy",
        default=EXPORT_SEPARATORS["lcl"],
    ),
    boolean_flag(
        "--reconcile",
        "also reconcile the loaded copies and print their error scenarios",
    ),
    OUTPUT_OPTION,
)
def applications_load(spark: SparkSession, args: Namespace) -> None:
    """Load both replicas' CSV exports into typed tables and quarantine malformed lines."""
    lines_df = jobs.read_exports(spark, {"gcp": args.gcp, "lcl": args.local})
    separators = {"gcp": args.gcp_separator, "lcl": args.local_separator}
    if args.reconcile:
        common.show(
            jobs.reconcile_exports(lines_df, Layer(spark, args.output), separators)
        )
    else:
        jobs.load_exports(lines_df, Layer(spark, args.output), separators)


@commands.add(*_COPIES, OUTPUT_OPTION, _STRICT)
def applications_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the replicas row by row and write the validation and errors tables."""
    validation_df = jobs.write_reconciliation(
        _load_replicas(spark, args), Layer(spark, args.output), args.strict
    )
    common.show(verdict_counts(validation_df))


@commands.add(
    required("--reconciled", "folder into which a reconciliation was written")
)
def applications_summarize(spark: SparkSession, args: Namespace) -> None:
    """Print a saved reconciliation's totals, status counts, error scenarios and value counts for known issues."""
    common.show_all(
        jobs.ValidationTables.in_layer(Layer(spark, args.reconciled)).reports()
    )


@commands.add(*_COPIES, *_PUBLISHED, _STRICT)
def applications_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the reconciliation and its errors as named tables, and print the five verification reports."""
    jobs.ValidationTables(spark, args.validation, args.errors).publish(
        args.gcp, args.local, args.strict
    )
    applications_verify(spark, args)


@commands.add(*_PUBLISHED)
def applications_verify(spark: SparkSession, args: Namespace) -> None:
    """Print the five verification reports from the published tables without rerunning the reconciliation."""
    common.show_all(
        jobs.ValidationTables(spark, args.validation, args.errors).reports()
    )


@commands.add(*_COPIES, OUTPUT_OPTION)
def applications_repair(spark: SparkSession, args: Namespace) -> None:
    """Write a cloud replica deduplicated by id and backfilled from the local replica."""
    repaired_df = jobs.write_repaired_replica(
        _load_replicas(spark, args), Layer(spark, args.output)
    )
    common.show(repaired_df.groupBy("repair").count())


@commands.add(
    required("--gcp", "Parquet path into which the cloud copy is being loaded"),
    required("--local", "Parquet path into which the local copy is being loaded"),
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
)
def applications_follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each id's reconciliation status while both replicas are being loaded."""
    streams = ReplicaPair(
        stream_table(spark, args.gcp), stream_table(spark, args.local)
    ).normalized()
    StreamingReconciliation(*streams, JOIN_KEY, ATTRIBUTES, SIDES, args.output).start(
        args.interval
    ).awaitTermination()


def _load_replicas(spark: SparkSession, args: Namespace) -> ReplicaPair:
    return ReplicaPair(read_table(spark, args.gcp), read_table(spark, args.local))
