"""A daily CSV feed with a configurable schema, buffered until a load day and then upserted into a table by key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyline.feeds.gate import ReleaseSchedule
from tallyline.feeds.inbox import Delivery, Inbox, read_deliveries
from tallyline.feeds.ledger import FileLedger, Load, intake
from tallyline.functions.text import quoted
from tallyline.operators.frames import any_of, alias_columns
from tallyline.operators.joins import lookup
from tallyline.session import run_concurrently
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import create_literal_df
from tallyline.sources.upserts import UpsertTable
from tallyline.streaming.runner import POLL_INTERVAL

logger = logging.getLogger(__name__)

_ROW_POSITION_TYPE = (
    "struct<file_name: string, file_block_start: bigint, row_no: bigint>"
)
_FILE_LISTING_SCHEMA = "file_id bigint, path string, file_name string, arrived_at timestamp_ntz, is_unreadable boolean"


@dataclass(frozen=True)
class FeedLayout:
    """The format of a feed: a CSV file with a header, the DDL schema ``columns``, and ``keys`` that identify a row.

    Empty fields are read as null, and strings are not trimmed. ``multiline`` allows line breaks in quoted values but
    makes files unsplittable; turn it off, or deliver a directory of part files, to read a large delivery in parallel.
    """

    file_name: str
    columns: str
    keys: Sequence[str]
    separator: str = ","
    multiline: bool = True

    @cached_property
    def fields(self) -> StructType:
        """The schema parsed from ``columns``."""
        return StructType.fromDDL(self.columns)

    def struct_of(self, names: Sequence[str]) -> str:
        """Return the DDL type of a struct of the named columns."""
        return f"struct<{', '.join(f'{quoted(name)}: {self.fields[name].dataType.simpleString()}' for name in names)}>"


class KeyedFeed:
    """Ingests a feed from ``inbox``, storing its backlog, ledger and merged table in ``folder``.

    A delivery moves from the inbox to ``claimed``, then to ``archived`` once it is loaded, or to ``errors`` if it is
    unreadable or its header or any row does not match the layout. It keeps a unique name throughout.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        layout: FeedLayout,
        schedule: ReleaseSchedule = ReleaseSchedule(),
    ) -> None:
        if not layout.keys or not set(layout.keys) <= set(layout.fields.names):
            raise ValueError(
                f"The keys must be some of the columns {layout.fields.names}, not {layout.keys}."
            )
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._gate = schedule
        self.inbox = Inbox(spark, inbox, folder, layout.file_name)
        self.ledger = FileLedger(spark, folder, schedule, figures="path string")
        line_schema = f"file_id bigint, record {layout.struct_of(layout.fields.names)}"
        self.keyless_lines = BatchTable(
            spark, storage.join(folder, "keyless_lines"), line_schema
        )
        self._backlog = BatchTable(
            spark,
            storage.join(folder, "backlog"),
            f"{line_schema}, place {_ROW_POSITION_TYPE}, is_bad boolean",
        )
        merged_schema = f"key {layout.struct_of(layout.keys)}, {line_schema}, arrived_at timestamp_ntz, n_lines bigint, load_no bigint"
        self._merged = UpsertTable(
            spark, storage.join(folder, "merged"), merged_schema, ["key"], ["load_no"]
        )

    def start(self, interval: str | None = POLL_INTERVAL) -> StreamingQuery:
        """Stage every delivery, and load all pending ones whenever a valid one arrives on a load day."""
        return self.inbox.watch(self._take, interval)

    def flush(self, clock: datetime | None = None) -> int:
        """Load the backlog without waiting for an arrival if ``clock`` is on a load day, and return the file count."""
        return self._archiving(
            partial(self.ledger.load, partial(self._gate.release_at, clock=clock))
        )

    def read(self) -> DataFrame:
        """Return the latest record for each key, with ``arrived_at``, ``released_at`` and ``n_lines``.

        The latest record is the key's last row in its most recent loaded delivery. ``released_at`` is the time of the
        arrival that triggered that delivery's load, and ``n_lines`` counts all loaded rows for the key.
        """
        releases_df = (
            self.ledger.archive.read()
            .groupBy("file_id")
            .agg(F.min("loaded_at").alias("released_at"))
        )
        joined_df = lookup(
            self._merged.read(), materialize(releases_df), ["file_id"], "left"
        )
        return joined_df.select("record.*", "arrived_at", "released_at", "n_lines")

    def _take(self, deliveries: Sequence[Delivery], batch_id: int) -> None:
        if not self.ledger.is_staged(batch_id):
            self._stage(deliveries, batch_id)
        quarantined_df = self.ledger.received.read([batch_id]).filter(
            "intake = 'quarantined'"
        )
        for path in self._move(quarantined_df, "errors"):
            logger.error(
                "A delivery is unreadable or malformed, and was moved to %s.", path
            )
        self._archiving(self.ledger.load_on_arrival)

    def _stage(self, deliveries: Sequence[Delivery], batch_id: int) -> None:
        """Parse the batch once, writing directly to the backlog. Only rows from accepted files are ever loaded."""
        raw_schema = ", ".join(
            f"{quoted(name)} string"
            for name in [*self._layout.fields.names, "_unsplit"]
        )
        reader = self._spark.read.schema(raw_schema).options(
            header=True,
            enforceSchema=False,
            sep=self._layout.separator,
            multiLine=self._layout.multiline,
            escape='"',
            charToEscapeQuoteEscaping='"',
            columnNameOfCorruptRecord="_unsplit",
        )
        matching_deliveries = [
            delivery
            for delivery in deliveries
            if delivery.file_name == self._layout.file_name
        ]
        lines_df, unreadable = read_deliveries(
            self._spark,
            reader,
            matching_deliveries,
            lambda raw_df: self._backlog.write(batch_id, self._typed(raw_df)),
        )

        files_df = create_literal_df(
            self._spark,
            [(*delivery[:4], delivery in unreadable) for delivery in deliveries],
            _FILE_LISTING_SCHEMA,
        )
        counts_df = lines_df.groupBy("file_id").agg(
            F.count("*").alias("n_lines"), F.count_if("is_bad").alias("n_malformed")
        )
        file_stats_df = files_df.join(counts_df, "file_id", "left").fillna(
            0, ["n_lines", "n_malformed"]
        )
        self.ledger.receive(
            batch_id, file_stats_df.withColumn("intake", intake(self._layout.file_name))
        )
        self.ledger.finish_staging(batch_id)

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        def empty_to_null(name: str) -> Column:
            return F.nullif(F.col(quoted(name)), F.lit(""))

        typed_cols = {
            field.name: empty_to_null(field.name).try_cast(field.dataType)
            for field in self._layout.fields
        }
        cast_failures = [
            empty_to_null(name).isNotNull() & value.isNull()
            for name, value in typed_cols.items()
        ]
        return raw_df.select(
            F.col("_number").alias("file_id"),
            F.struct(*alias_columns(typed_cols)).alias("record"),
            F.col("_place").alias("place"),
            any_of([F.isnotnull("_unsplit"), *cast_failures]).alias("is_bad"),
        )

    def _merge(self, load: Load) -> None:
        lines_df = lookup(
            self._backlog.read(load.batches),
            load.files.select("file_id", "arrived_at"),
            ["file_id"],
        )
        key_cols = {name: F.col("record")[name] for name in self._layout.keys}
        has_null_key = any_of(key.isNull() for key in key_cols.values())
        keyed_df = lines_df.filter(~has_null_key).withColumns(
            {"key": F.struct(*alias_columns(key_cols)), "n_lines": F.lit(1)}
        )

        versions_df = keyed_df.unionByName(
            self._merged.lookup(keyed_df.select("key"), load.number),
            allowMissingColumns=True,
        )
        latest = F.max_by(
            F.struct("file_id", "record", "arrived_at"),
            F.struct("arrived_at", "file_id", "place"),
        )
        merged_df = versions_df.groupBy("key").agg(
            latest.alias("last"), F.sum("n_lines").alias("n_lines")
        )
        upserts_df = merged_df.select(
            "key",
            "last.*",
            "n_lines",
            F.lit(load.number).cast("bigint").alias("load_no"),
        )
        writes = {
            "merge": partial(self._merged.merge, load.number, upserts_df),
            "set aside": partial(
                self.keyless_lines.write, load.number, lines_df.filter(has_null_key)
            ),
        }
        run_concurrently(self._spark, writes)

    def _archiving(self, run_load: Callable[[Callable[[Load], None]], int]) -> int:
        """Run a load and archive its files, first archiving the previous load's files in case it was interrupted."""
        self._move(self.ledger.last_load(), "archived")
        if n_files := run_load(self._merge):
            self._move(self.ledger.last_load(), "archived")
        return n_files

    def _move(self, deliveries_df: DataFrame, destination: str) -> list[str]:
        """Move the deliveries that are still in ``claimed`` to a subfolder, and return every delivery's target path."""
        fs = storage.Files(self._spark, self._folder)
        folder = storage.join(self._folder, destination)
        fs.make_folder(folder)
        targets = {
            row.path: storage.join(folder, row.path.rpartition("/")[2])
            for row in deliveries_df.collect()
        }
        for path in filter(fs.exists, targets):
            fs.move(path, targets[path])
        return list(targets.values())
