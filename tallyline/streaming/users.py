"""Tables maintained incrementally from the raw log. Rows may arrive out of order and arbitrarily late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.session import run_concurrently
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import Layer
from tallyline.sources.upserts import UpsertTable
from tallyline.streaming.runner import POLL_INTERVAL, start_foreach_batch
from tallyline.users import indicators, records
from tallyline.users.records import TRUSTED_TABLES, VIOLATION_SCHEMA


class StreamingTrustedLayer:
    """Maintain the four trusted tables so that they match a full rebuild from the log rows processed so far.

    Invalid records are also upserted, with ``is_sound`` set to false. They act as tombstones, hiding the user
    and preventing a late-arriving older record from restoring them.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._tables: dict[str, UpsertTable] = {}
        for name, table in TRUSTED_TABLES.items():
            schema = f"{table.schema}, raw_id bigint, is_sound boolean"
            self._tables[name] = UpsertTable(
                spark, storage.join(base_dir, name), schema, [table.key], ["raw_id"]
            )
        self.violations = BatchTable(
            spark, storage.join(base_dir, "violations"), VIOLATION_SCHEMA
        )

    def start(
        self, log_df: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of raw log rows."""
        return start_foreach_batch(log_df, self.apply, self._folder, interval)

    def apply(self, log_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of log rows into the tables, and write its violations."""
        latest_df = materialize(
            records.validate_records(records.get_latest_records(log_df)).drop(
                "violations"
            )
        )
        updates = records.split_into_tables(latest_df, keep=["raw_id", "is_sound"])
        writes = {
            name: partial(table.merge, batch_id, updates[name])
            for name, table in self._tables.items()
        }
        writes["violations"] = partial(
            self.violations.write, batch_id, records.violations(log_df)
        )
        run_concurrently(log_df.sparkSession, writes)

    def read(self) -> dict[str, DataFrame]:
        """Return the valid rows by table name, each with its source ``raw_id``."""
        return {
            name: table.read().filter("is_sound").drop("is_sound")
            for name, table in self._tables.items()
        }

    def read_joined(self) -> DataFrame:
        """Return the four tables joined into one DataFrame."""
        tables = {
            name: df if name == "users" else df.drop("raw_id")
            for name, df in self.read().items()
        }
        return records.join_tables(tables).select("id", "raw_id", *records.FIELD_PATHS)


class StreamingKpis:
    """Refresh the KPI table from running totals after each micro-batch.

    A newer version of a user adds its measures to the totals and retracts those of the version it replaces.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        measures_schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in indicators.MEASURE_TYPES.items()
        )
        user_schema = f"user_id bigint, raw_id bigint, {measures_schema}"
        self._folder = base_dir
        self._per_user = UpsertTable(
            spark,
            storage.join(base_dir, "per_user"),
            user_schema,
            ["user_id"],
            ["raw_id"],
        )
        self._totals = BatchTable(
            spark, storage.join(base_dir, "totals"), measures_schema
        )
        self._mart = Layer(spark, base_dir)

    def start(
        self, log_df: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of raw log rows."""
        return start_foreach_batch(log_df, self.apply, self._folder, interval)

    def apply(self, log_df: DataFrame, batch_id: int) -> None:
        """Update the running totals with one micro-batch of log rows, and publish the KPIs."""
        self._per_user.merge(
            batch_id,
            indicators.with_record_measures(records.get_latest_records(log_df)),
        )
        previous_totals_df = self._totals.read_last(before=batch_id).withColumn(
            "sign", F.lit(1)
        )
        signed_df = self._per_user.effect_of(batch_id).unionByName(
            previous_totals_df, allowMissingColumns=True
        )
        totals_df = signed_df.agg(
            *indicators.sum_measures(lambda measure: F.col(measure) * F.col("sign"))
        )
        indicators.publish_kpis(
            indicators.unpivot_kpis(self._totals.write(batch_id, totals_df)), self._mart
        )

    def read(self) -> DataFrame:
        """Return the four KPIs as of the last batch."""
        if self._totals.batches():
            return indicators.read_published_kpis(self._mart)
        return indicators.unpivot_kpis(
            self._totals.read().agg(*indicators.sum_measures())
        )


class FeedQualityMonitor:
    """Count total, invalid and valid rows per UTC ingestion date. The streaming state holds one row per date."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._days = BatchTable(
            spark,
            storage.join(base_dir, "daily_counts"),
            "ingestion_date date, n_rows bigint, n_null_key bigint, n_not_object bigint, n_incomplete bigint, "
            "n_sound bigint",
        )

    def start(
        self, log_df: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of raw log rows."""
        counts = (
            records.parse_records(log_df)
            .groupBy(F.col("ingestion_timestamp").cast("date").alias("ingestion_date"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull("user_id")).alias("n_null_key"),
                F.count_if(F.isnull("payload")).alias("n_not_object"),
                F.count_if(F.isnotnull("payload") & ~F.col("is_complete")).alias(
                    "n_incomplete"
                ),
                F.count_if("is_sound").alias("n_sound"),
            )
        )
        return start_foreach_batch(
            counts,
            lambda df, batch_id: self._days.write(batch_id, df),
            self._folder,
            interval,
            output_mode="complete",
        )

    def read(self) -> DataFrame:
        """Return the daily counts as of the last batch."""
        return self._days.read_last()
