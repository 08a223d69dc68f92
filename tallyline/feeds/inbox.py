"""A landing directory for deliveries that share one file name and often reuse the same path.

Spark's file stream source never reprocesses a path, skips empty files, and fails permanently on an unreadable file.
Each delivery is therefore *claimed* first: it is moved to a unique path and recorded in a manifest under ``tickets``.
Jobs stream the manifests and read the deliveries they list. These layouts are accepted at any depth in the inbox:

* ``<file name>``: a file or a directory of part files, whose modification time is used as the arrival time;
* ``delivery=<UTC time>_<id>/<file name>``: the sender supplies the time, as ``20250106T114322.000000``, and the id;
* ``delivery=<UTC time>_<id>_<file name>/<any parts>``: the same, for a delivery made up of part files.

Write a delivery elsewhere or under a name that starts with a dot, and then move it into place. Other files are never
opened, and are left in place unless they are inside a ``delivery=`` directory.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple, TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.session import configured
from tallyline.sources import storage
from tallyline.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

CLAIM_SECONDS = 10.0

_TICKET = "number bigint, path string, file_name string, arrived_at timestamp_ntz, stated_id bigint"
_STATED = re.compile(
    r"delivery=([0-9]{8}T[0-9]{6}\.[0-9]{6})_(-?[0-9]{1,19})(?:_(.*))?", re.DOTALL
)
# Listing up to this many paths on the driver is faster than starting a Spark job to do it.
_LIST_DIRECTLY = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}


class Delivery(NamedTuple):
    """A claimed delivery. Its ``number`` is unique and increases with the claim time."""

    number: int
    path: str
    file_name: str
    arrived_at: datetime
    stated_id: int | None


class Inbox:
    """Claims deliveries from ``folder`` into ``work_folder``, which must be on the same file system."""

    def __init__(
        self, spark: SparkSession, folder: str, work_folder: str, file_name: str
    ) -> None:
        if storage.join(work_folder, "").startswith(storage.join(folder, "")):
            raise ValueError("The work folder must lie outside the inbox.")
        self._spark = spark
        self._folder = folder
        self._work_folder = work_folder
        self._file_name = file_name
        self._claimed = storage.join(work_folder, "claimed")
        self._tickets = storage.join(work_folder, "tickets")
        self._draft = storage.join(work_folder, "_claim-draft")
        self._open = storage.join(work_folder, "_claim-open")
        self._files = storage.Files(spark, folder)
        for required_folder in (folder, self._claimed, self._tickets):
            self._files.make_folder(required_folder)

    def claim(self, arrived_at: datetime | None = None) -> None:
        """Move all deliveries out of the inbox. ``arrived_at`` (UTC) applies to those with no sender-supplied time.

        The manifest is written before the first move and published after the last, so an interrupted claim is
        completed by the next one.
        """
        if self._files.exists(self._open):
            self._carry_out(
                list(map(json.loads, self._files.read(self._open).splitlines()))
            )
        entries: list[dict] = []
        first_number = time.time_ns() // 1000
        for source in self._arrivals(self._folder):
            entries += self._entries(source, first_number + len(entries), arrived_at)
        if entries:
            self._files.write(self._draft, "\n".join(map(json.dumps, entries)).encode())
            self._files.move(self._draft, self._open)
            self._carry_out(entries)

    def watch(
        self,
        batch_handler: Callable[[Sequence[Delivery], int], None],
        interval: str | None,
    ) -> StreamingQuery:
        """Poll for deliveries and pass each micro-batch to ``batch_handler`` via :func:`start_foreach_batch`."""

        def process_manifest_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(
                sorted(Delivery(*row) for row in batch_df.collect()), batch_id
            )

        self.claim()
        manifest_stream = self._spark.readStream.options(
            **storage.FILE_STREAM_OPTIONS
        ).json(self._tickets, _TICKET)
        query = start_foreach_batch(
            manifest_stream, process_manifest_batch, self._work_folder, interval
        )
        if interval:
            threading.Thread(
                target=self._claim_during,
                args=[query],
                name="inbox claims",
                daemon=True,
            ).start()
        return query

    def _claim_during(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self.claim()
            except (OSError, Py4JJavaError):
                logger.exception(
                    "Could not claim the deliveries in %s; they will be tried again.",
                    self._folder,
                )
            time.sleep(CLAIM_SECONDS)

    def _arrivals(self, folder: str) -> Iterator[str]:
        for name, is_folder in self._files.entries(folder):
            if name == self._file_name or (is_folder and _parse_folder_name(name)):
                yield storage.join(folder, name)
            elif is_folder and _is_visible(name):
                yield from self._arrivals(storage.join(folder, name))

    def _entries(
        self, source: str, first_number: int, arrived_at: datetime | None
    ) -> list[dict]:
        """Build one manifest entry per delivery in ``source``, including the source and target paths of its move."""
        if sender_metadata := _parse_folder_name(source.rpartition("/")[2]):
            arrived_at, stated_id, name = sender_metadata
        else:
            arrived_at, stated_id, name = (
                arrived_at or self._files.modified_at(source),
                None,
                self._file_name,
            )
        # Keep the file extension, because the reader infers the compression codec from it.
        target = storage.join(
            self._claimed,
            f"delivery-{first_number}-{'stated' if sender_metadata else name}",
        )
        paths = {name: target}
        if name is None:
            paths = {
                name: storage.join(target, name)
                for name, _ in self._files.entries(source)
                if _is_visible(name)
            }
        ordered_names = sorted(paths, key=lambda name: name != self._file_name)
        move_fields = {
            "arrived_at": arrived_at.isoformat(),
            "source": source,
            "target": target,
        }
        return [
            Delivery(
                first_number + index, paths[name], name, arrived_at, stated_id
            )._asdict()
            | move_fields
            for index, name in enumerate(ordered_names)
        ]

    def _carry_out(self, entries: Sequence[dict]) -> None:
        for entry in entries:
            if not self._files.exists(entry["target"]) and self._files.exists(
                entry["source"]
            ):
                self._files.move(entry["source"], entry["target"])
        self._files.move(
            self._open, storage.join(self._tickets, f"{entries[0]['number']}.json")
        )


def read_deliveries(
    spark: SparkSession,
    reader: DataFrameReader,
    deliveries: Sequence[Delivery],
    use: Callable[[DataFrame], Result],
) -> tuple[Result, list[Delivery]]:
    """Pass the deliveries' CSV records to ``use``, which must consume them all and be safe to retry.

    Each record has its delivery's ``_number`` and a ``_place`` sort key for its position in that delivery. Deliveries
    that cannot be fully read are excluded entirely and returned alongside the result of ``use``.
    """
    unreadable: list[Delivery] = []
    while True:
        readable = [delivery for delivery in deliveries if delivery not in unreadable]
        try:
            with configured(spark, _LIST_DIRECTLY):
                df = reader.csv(
                    [storage.escape_glob(delivery.path) for delivery in readable],
                    recursiveFileLookup=True,
                )
            path_suffix = F.substring_index(
                "_metadata.file_path", "/claimed/delivery-", -1
            )
            delivery_number = F.substring_index(path_suffix, "-", 1).cast("bigint")
            row_no = F.monotonically_increasing_id().alias("row_no")
            row_position = F.struct(
                "_metadata.file_name", "_metadata.file_block_start", row_no
            )
            return (
                use(
                    df.select(
                        "*",
                        delivery_number.alias("_number"),
                        row_position.alias("_place"),
                    )
                ),
                unreadable,
            )
        except (Py4JJavaError, PySparkException) as error:
            failed_ids = re.findall(
                r"\[(?:FAILED_READ_FILE|PATH_NOT_FOUND)[^\n]*?/delivery-([0-9]{16,})-",
                str(error),
            )
            if not (
                failed := [
                    delivery
                    for delivery in readable
                    if str(delivery.number) in failed_ids
                ]
            ):
                raise
            unreadable += failed


def _parse_folder_name(name: str) -> tuple[datetime, int, str | None] | None:
    """Parse the arrival time, id and optional file name from a ``delivery=`` folder name, or return None."""
    with suppress(ValueError):
        if (match := _STATED.fullmatch(name)) and -(2**63) <= int(match[2]) < 2**63:
            return (
                datetime.fromisoformat(match[1]),
                int(match[2]),
                match[3] and unquote(match[3]),
            )
    return None


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))
