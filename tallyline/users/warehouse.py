"""Jobs that write the user warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.errors import DataQualityError
from tallyline.operators.upsert import upsert
from tallyline.session import run_concurrently
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import Layer
from tallyline.users import records
from tallyline.users.checks import build_quality_checks
from tallyline.users.indicators import compute_kpis, publish_kpis
from tallyline.users.ingestion import RawLog
from tallyline.users.records import TRUSTED_TABLES, VIOLATION_SCHEMA

LAYERS = ("raw", "trusted", "quality", "mart")


class UserWarehouse:
    """The ``raw``, ``trusted``, ``quality`` and ``mart`` layers under one base path.

    Each stage reads only persisted upstream output, so any stage can be rerun independently.
    ``earlier_log`` is the path of an existing raw log to continue.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, earlier_log: str | None = None
    ) -> None:
        self.raw = RawLog(spark, storage.join(base_path, "raw"), earlier_log)
        self.trusted = Layer(spark, storage.join(base_path, "trusted"))
        self.quality = Layer(spark, storage.join(base_path, "quality"))
        self.mart = Layer(spark, storage.join(base_path, "mart"))
        self._raw_tables = {
            "users": self.raw,
            "unusable_responses": self.raw.unusable_responses,
        }
        self._layers = {
            "trusted": self.trusted,
            "quality": self.quality,
            "mart": self.mart,
        }

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table by layer and name, such as ``("raw", "users")`` or ``("trusted", "bank")``."""
        return (
            self._raw_tables[name].read()
            if layer == "raw"
            else self._layers[layer].read(name)
        )

    def register_views(self, layer: str) -> None:
        """Register each table in a layer as a temporary view of the same name, for use with ``spark.sql``."""
        for name in self._raw_tables if layer == "raw" else self._layers[layer].names():
            self.read(layer, name).createOrReplaceTempView(name)

    def run(
        self,
        responses: DataFrame,
        strict: bool = False,
        reviewed_up_to: int | None = None,
    ) -> DataFrame:
        """Ingest the responses, rebuild the trusted layer, run quality checks, and return the refreshed KPIs."""
        self.raw.append(responses)
        self.rebuild_trusted(strict, reviewed_up_to)
        self.check_quality()
        return self.refresh_indicators()

    def rebuild_trusted(
        self, strict: bool = False, reviewed_up_to: int | None = None
    ) -> dict[str, DataFrame]:
        """Rebuild the four trusted tables from each user's latest record, and return them.

        Invalid records, including all with a null user id, are reported and excluded. With ``strict`` the job fails
        instead, leaving the existing tables unchanged. Records with a null user id can never be superseded, so
        violations with ``raw_id <= reviewed_up_to`` do not fail the job. Rerun if interrupted between writes.
        """
        latest_records = materialize(records.validate_latest_records(self.raw.read()))
        violations = self.quality.replace(
            "violations", records.explode_violations(latest_records)
        )
        if reviewed_up_to is not None:
            violations = violations.filter(F.col("raw_id") > reviewed_up_to)
        if strict and not violations.isEmpty():
            raise DataQualityError(
                f"Some records are broken; see {self.quality.path('violations')}."
            )
        return self.trusted.replace_all(
            records.split_into_tables(latest_records.filter("is_sound"))
        )

    def check_quality(self) -> dict[str, DataFrame]:
        """Run the seven quality checks on the persisted layers, then write and return the results by check name."""
        trusted = {name: self.read("trusted", name) for name in TRUSTED_TABLES}
        return self.quality.replace_all(
            build_quality_checks(trusted, self.read("raw", "users"))
        )

    def refresh_indicators(self) -> DataFrame:
        """Rebuild the KPI table from the persisted trusted tables, and return the four KPIs."""
        kpis = compute_kpis(
            self.read("trusted", "users"), self.read("trusted", "professional_info")
        )
        return publish_kpis(kpis, self.mart)


class MergedTrustedLayer:
    """A trusted layer maintained by incremental upserts, for users whose history is not in the raw log.

    Each run writes the next version of the four tables and then checkpoints the last processed ``raw_id``.
    An interrupted run leaves the previous version active and can safely be retried.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._tables = {
            name: BatchTable(
                spark,
                storage.join(base_path, name),
                f"{table.schema}, change_type string",
            )
            for name, table in TRUSTED_TABLES.items()
        }
        self._progress = BatchTable(
            spark, storage.join(base_path, "progress"), "last_raw_id bigint"
        )
        self.violations = BatchTable(
            spark, storage.join(base_path, "violations"), VIOLATION_SCHEMA
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the current version of each table, including each row's ``change_type`` from the last merge."""
        version = self._progress.batches()[-1:]
        return {name: table.read(version) for name, table in self._tables.items()}

    def merge(
        self, log: DataFrame, initial_tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Upsert the unprocessed log rows. The first run starts from ``initial_tables``."""
        version = self._progress.next_batch()
        current_tables = initial_tables
        if version > 0:
            current_tables = {
                name: df.drop("change_type") for name, df in self.read().items()
            }
            high_watermark = self._progress.read_last().first().last_raw_id
            log = (
                log
                if high_watermark is None
                else log.filter(F.col("raw_id") > high_watermark)
            )
            if log.isEmpty():
                return self.read()

        latest_records = materialize(records.validate_latest_records(log))
        updates = records.split_into_tables(latest_records.filter("is_sound"))
        writes = {
            name: partial(
                table.write,
                version,
                upsert(current_tables[name], updates[name], TRUSTED_TABLES[name].key),
            )
            for name, table in self._tables.items()
        }
        writes["violations"] = partial(
            self.violations.write, version, records.explode_violations(latest_records)
        )
        run_concurrently(log.sparkSession, writes)
        self._progress.write(version, log.agg(F.max("raw_id").alias("last_raw_id")))
        return self.read()
