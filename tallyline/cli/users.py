"""Subcommands for the users feed."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.cli import common
from tallyline.cli.common import (
    OUTPUT_OPTION,
    RESULT_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    optional,
    positional,
    required,
    boolean_flag,
)
from tallyline.sources.responses import read_bodies, read_responses
from tallyline.sources.tables import Layer
from tallyline.streaming.runner import stream_table
from tallyline.streaming.users import (
    FeedQualityMonitor,
    StreamingKpis,
    StreamingTrustedLayer,
)
from tallyline.users.history import compact_log
from tallyline.users.ingestion import LOG_SCHEMA, read_log
from tallyline.users.records import TRUSTED_TABLES
from tallyline.users.warehouse import LAYERS, MergedTrustedLayer, UserWarehouse

commands = CommandRegistry()

_WAREHOUSE = (
    required("--warehouse", "folder of the layers raw, trusted, quality and mart"),
    optional(
        "--earlier-log",
        "Parquet path of an existing raw log that the warehouse continues",
    ),
)
_RESPONSES = (
    required(
        "--responses", "JSON-lines files with one answer of the users service per line"
    ),
    boolean_flag(
        "--bare-bodies",
        "each file is instead the body of one answer, numbered in its name",
    ),
)
_STRICT = (
    boolean_flag(
        "--strict",
        "stop and keep the old tables if a user's newest record is broken, or a record has no user",
    ),
    optional(
        "--reviewed-up-to",
        "the raw_id up to which violations are known and do not stop a strict run",
        type=int,
    ),
)
_LOG = required("--log", "Parquet path of the raw log")
_LIVE_TABLES = {
    "trusted": StreamingTrustedLayer,
    "indicators": StreamingKpis,
    "feed-quality": FeedQualityMonitor,
}


@commands.add(*_RESPONSES, *_WAREHOUSE, *_STRICT)
def users_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest API responses, rebuild the trusted layer, run data quality checks and refresh the KPIs."""
    common.show(
        _build_warehouse(spark, args).run(
            _load_responses(spark, args), args.strict, args.reviewed_up_to
        )
    )


@commands.add(*_RESPONSES, *_WAREHOUSE)
def users_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append records from landed API responses to the raw log."""
    _build_warehouse(spark, args).raw.append(_load_responses(spark, args))


@commands.add(*_WAREHOUSE, *_STRICT)
def users_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four trusted tables from the raw log."""
    _build_warehouse(spark, args).rebuild_trusted(args.strict, args.reviewed_up_to)


@commands.add(*_WAREHOUSE)
def users_check(spark: SparkSession, args: Namespace) -> None:
    """Run the seven data quality checks, then write and print the results."""
    results = _build_warehouse(spark, args).check_quality()
    common.show_all(
        {name: df.orderBy(F.desc("qtd"), df.columns[0]) for name, df in results.items()}
    )


@commands.add(*_WAREHOUSE)
def users_indicators(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the KPI table from the trusted layer."""
    common.show(_build_warehouse(spark, args).refresh_indicators())


@commands.add(
    positional(
        "sql",
        "a Spark SQL query, such as 'SELECT gender, count(*) FROM users GROUP BY gender'",
    ),
    optional(
        "--layer",
        "the layer whose tables the query names",
        choices=LAYERS,
        default="trusted",
    ),
    *_WAREHOUSE,
    RESULT_OPTION,
)
def users_sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query against the tables of one layer."""
    _build_warehouse(spark, args).register_views(args.layer)
    common.write_or_show(spark.sql(args.sql), args.output)


@commands.add(
    _LOG,
    required("--trusted", "folder of the four tables that the first merge starts from"),
    OUTPUT_OPTION,
)
def users_merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge unprocessed log rows into an existing trusted layer."""
    initial_tables = {
        name: Layer(spark, args.trusted).read(name) for name in TRUSTED_TABLES
    }
    merged_tables = MergedTrustedLayer(spark, args.output).merge(
        read_log(spark, args.log), initial_tables
    )
    common.show(merged_tables["users"].groupBy("change_type").count())


@commands.add(
    _LOG,
    required("--output", "Parquet path, which must not exist yet, for the smaller log"),
)
def users_compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the raw log, dropping unchanged duplicate records."""
    compact_log(read_log(spark, args.log)).write.parquet(args.output)


@commands.add(
    required("--table", "what to keep current", choices=_LIVE_TABLES),
    _LOG,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
)
def users_follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the trusted tables, KPIs or daily feed quality metrics as the raw log grows."""
    streaming_table = _LIVE_TABLES[args.table](spark, args.output)
    streaming_table.start(
        stream_table(spark, args.log, LOG_SCHEMA), args.interval
    ).awaitTermination()


def _build_warehouse(spark: SparkSession, args: Namespace) -> UserWarehouse:
    return UserWarehouse(spark, args.warehouse, args.earlier_log)


def _load_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return (read_bodies if args.bare_bodies else read_responses)(spark, args.responses)
