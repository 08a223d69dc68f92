"""Track which files of a feed have been received, are pending release, and have been loaded."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.feeds.gate import ReleaseSchedule
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.scratch import materialize

# Senders may reuse ids, so the key also includes the batch that staged the file.
FILE_KEY = ["file_id", "staged_in"]

_FILE_SCHEMA = "file_id bigint, staged_in bigint, file_name string, arrived_at timestamp_ntz, n_lines bigint"


def intake(file_name: str) -> Column:
    """Classify each file as ``ignored``, ``quarantined`` or ``accepted``.

    Files not named ``file_name`` are ignored. Those that are unreadable or have a malformed row are quarantined.
    All others are accepted, including empty files.
    """
    has_failed = F.col("is_unreadable") | (F.col("n_malformed") > 0)
    return (
        F.when(F.col("file_name") != file_name, "ignored")
        .when(has_failed, "quarantined")
        .otherwise("accepted")
    )


class Load(NamedTuple):
    """A load's number, its materialized ``files`` with their ``loaded_at``, and the batches that staged them.

    ``redated`` holds any files from previous loads whose ``loaded_at`` has been corrected to an earlier time.
    """

    number: int
    files: DataFrame
    batches: list[int]
    redated: DataFrame | None


class FileLedger:
    """Maintains the ``received`` and ``archive`` tables: one row per file, with the extra DDL columns in ``figures``.

    Checkpoints list only the batches that still have pending files and the loads that have ``begun`` processing
    them, so the cost of a step does not grow with the history. Each step updates its checkpoint last, so an
    interrupted step is retried and overwrites its partial output. One staging job and one loading job may run
    concurrently.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schedule: ReleaseSchedule, figures: str
    ) -> None:
        def build_table(name: str, columns: str) -> BatchTable:
            return BatchTable(
                spark,
                storage.join(folder, name),
                f"{_FILE_SCHEMA}, {figures}, {columns}",
            )

        self.received = build_table("received", "intake string, n_malformed bigint")
        self.archive = build_table("archive", "loaded_at timestamp_ntz")
        self._gate = schedule
        self._staging = storage.ProgressCheckpoint(
            spark, self.received.folder, last_batch=-1, batches=[]
        )
        self._loading = storage.ProgressCheckpoint(
            spark,
            self.archive.folder,
            loads=0,
            done_up_to=-1,
            begun=[],
            last_release="",
        )

    def is_staged(self, batch_id: int) -> bool:
        """Return whether a batch has been fully staged."""
        return batch_id <= self._staging.read()["last_batch"]

    def receive(self, batch_id: int, classified_df: DataFrame) -> DataFrame:
        """Record and return the files of a batch, each with its :func:`intake` status."""
        return self.received.write(
            batch_id,
            classified_df.withColumn("staged_in", F.lit(batch_id).cast("bigint")),
        )

    def finish_staging(self, batch_id: int) -> None:
        """Mark a batch's accepted files as pending. Call this once the files are recorded and their rows stored."""
        accepted_df = self.received.read([batch_id]).filter("intake = 'accepted'")
        n_files, first_arrival = accepted_df.agg(
            F.count("*"), F.min("arrived_at")
        ).first()
        new_batches = (
            [
                {
                    "batch": batch_id,
                    "n_files": n_files,
                    "first_arrival": first_arrival.isoformat(),
                }
            ]
            if n_files
            else []
        )
        self._staging.update(
            last_batch=batch_id, batches=[*self._open_batches(), *new_batches]
        )

    def pending_files(self) -> DataFrame:
        """Return the accepted files that have not been loaded yet."""
        return self._pending(self._open_batches())

    def last_load(self) -> DataFrame:
        """Return the archived files of the last completed load."""
        return self.archive.read(range(self._loading.read()["loads"])[-1:])

    def statuses(self) -> DataFrame:
        """Return every received file with its current status."""
        loaded_df = (
            self.archive.read()
            .groupBy(*FILE_KEY)
            .agg(F.min("loaded_at").alias("loaded_at"))
        )
        return self._gate.ledger(self.received.read(), loaded_df, FILE_KEY)

    def load_on_arrival(self, write_fn: Callable[[Load], None]) -> int:
        """Load the files released by arrivals on load days, and return the file count.

        Files may be discovered out of arrival order. An out-of-order file is evaluated together with the archive,
        so the result is independent of processing order. Archived files it would have released earlier are backdated.
        """
        state = self._loading.read()
        if all(
            batch["first_arrival"] > state["last_release"]
            for batch in self._open_batches()
        ):
            return self.load(self._gate.release_on_arrival, write_fn)

        def release_with_history(pending_df: DataFrame) -> DataFrame:
            archive_df = self.archive.read(range(state["loads"]))
            loaded_df = archive_df.groupBy(archive_df.drop("loaded_at").columns).agg(
                F.min("loaded_at").alias("so_far")
            )
            released_df = self._gate.release_on_arrival(
                pending_df.unionByName(loaded_df, allowMissingColumns=True)
            )
            changed_df = released_df.filter("so_far IS NULL OR loaded_at < so_far")
            return changed_df.withColumn("is_redated", F.isnotnull("so_far"))

        return self.load(release_with_history, write_fn)

    def load(
        self,
        release_fn: Callable[[DataFrame], DataFrame],
        write_fn: Callable[[Load], None],
    ) -> int:
        """Pass the pending files selected by ``release_fn`` to ``write_fn``, archive them, and return their count.

        If the job fails between these steps, the files stay pending and the next load reuses the load number,
        overwriting the uncommitted load.
        """
        state = self._loading.read()
        open_batches = self._open_batches()
        if not open_batches:
            return 0
        released_df = materialize(
            release_fn(
                self._pending(open_batches).withColumn("is_redated", F.lit(False))
            )
        )
        batch_stats = (
            released_df.groupBy("is_redated", "staged_in")
            .agg(F.count("*"), F.max("loaded_at"))
            .collect()
        )
        if not (
            new_stats := [stats for is_redated, *stats in batch_stats if not is_redated]
        ):
            return 0
        batch_ids, counts, release_times = map(list, zip(*new_stats))
        redated_df = (
            released_df.filter("is_redated")
            if len(new_stats) < len(batch_stats)
            else None
        )
        write_fn(
            Load(
                state["loads"],
                released_df.filter("NOT is_redated"),
                batch_ids,
                redated_df,
            )
        )
        self.archive.write(state["loads"], released_df)

        batch_loads = [
            *state["begun"],
            *(
                [batch_id, state["loads"], count]
                for batch_id, count in zip(batch_ids, counts)
            ),
        ]
        last_completed_batch = state["done_up_to"]
        for batch in open_batches:
            if (
                sum(
                    count
                    for batch_id, _, count in batch_loads
                    if batch_id == batch["batch"]
                )
                < batch["n_files"]
            ):
                break
            last_completed_batch = batch["batch"]
        self._loading.update(
            loads=state["loads"] + 1,
            done_up_to=last_completed_batch,
            begun=[entry for entry in batch_loads if entry[0] > last_completed_batch],
            last_release=max(
                state["last_release"], *map(datetime.isoformat, release_times)
            ),
        )
        return sum(counts)

    def _open_batches(self) -> list[dict]:
        last_completed_batch = self._loading.read()["done_up_to"]
        return [
            batch
            for batch in self._staging.read()["batches"]
            if batch["batch"] > last_completed_batch
        ]

    def _pending(self, open_batches: list[dict]) -> DataFrame:
        accepted_df = self.received.read(
            batch["batch"] for batch in open_batches
        ).filter("intake = 'accepted'")
        load_numbers = {
            load_number for _, load_number, _ in self._loading.read()["begun"]
        }
        return (
            accepted_df.join(self.archive.read(load_numbers), FILE_KEY, "left_anti")
            if load_numbers
            else accepted_df
        )
