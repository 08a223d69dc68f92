"""Streaming queries that process all available raw log data and return the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.scratch import create_scratch_dir
from tallyline.sources.tables import load_table, repartition_if_small, table_path
from tallyline.streaming.runner import stream_table
from tallyline.streaming.users import (
    FeedQualityMonitor,
    StreamingKpis,
    StreamingTrustedLayer,
)


def stream_trusted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four trusted tables from the raw log stream and return them joined."""
    layer = StreamingTrustedLayer(spark, create_scratch_dir(spark, "live-trusted"))
    layer.start(_read_log_stream(spark, data_dir), interval=None).awaitTermination()
    return layer.read_joined()


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the KPI table from the raw log stream and return it."""
    mart = StreamingKpis(spark, create_scratch_dir(spark, "live-mart"))
    mart.start(_read_log_stream(spark, data_dir), interval=None).awaitTermination()
    return mart.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and invalid rows in the raw log stream per ingestion date."""
    monitor = FeedQualityMonitor(spark, create_scratch_dir(spark, "feed-quality"))
    monitor.start(_read_log_stream(spark, data_dir), interval=None).awaitTermination()
    return monitor.read()


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = load_table(spark, data_dir, "raw_users")
    return repartition_if_small(
        stream_table(spark, table_path(data_dir, "raw_users"), raw_df.schema),
        source=raw_df,
    )
