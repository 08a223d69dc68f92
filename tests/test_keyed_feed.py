"""A feed of the caller's own layout, always dropped at one path. All rows and damaged files are made up."""

from __future__ import annotations

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.feeds.keyed_feed import FeedLayout, KeyedFeed
from tallyline.sources import storage
from tests.awkward_tables import at
from tests.helpers import assert_rows_equal, collect_tuples

SATURDAY, SUNDAY, MONDAY, TUESDAY = (
    at(f"01-{day} 12:00:00.000001") for day in (11, 12, 13, 14)
)
LAYOUT = FeedLayout(
    "dues.csv",
    "branch int, `contract.no` string, due date",
    ["branch", "contract.no"],
    ";",
)


class Sender:
    """Drops each delivery at the same path, and has it claimed at the stated time."""

    def __init__(self, spark, folder: Path, layout: FeedLayout = LAYOUT) -> None:
        self.feed = KeyedFeed(
            spark, str(folder / "inbox"), str(folder / "feed"), layout
        )
        self.path = folder / "inbox" / layout.file_name
        self.folder = folder / "feed"

    def send(
        self,
        arrived_at: datetime,
        *lines: str,
        header: str = "branch;contract.no;due\n",
    ) -> None:
        self.path.write_text(header + "\n".join(lines), newline="")
        self.feed.inbox.claim(arrived_at)

    def run(self) -> list[tuple]:
        self.feed.start(interval=None).awaitTermination()
        return collect_tuples(self.feed.read())

    def counts(self) -> list[int]:
        return [
            len(list(self.folder.glob(f"{place}/delivery-*")))
            for place in ("claimed", "archived", "errors")
        ]


@pytest.fixture
def sender(spark, tmp_path) -> Sender:
    return Sender(spark, tmp_path)


def test_deliveries_wait_for_a_load_day_and_merge_by_key(sender, caplog):
    assert sender.run() == []
    stray = sender.path.with_name("old.csv.gz")
    stray.write_bytes(gzip.compress(b"1;a;\n" * 999)[:30])
    sender.send(
        SATURDAY, "1;a;2025-01-01", '1;" b;""\r\n";2025-01-02', ";a;2025-01-03", '1;"";'
    )
    sender.send(SUNDAY, "1;a;2025-01-05", "1;a;")
    sender.send(MONDAY, "2;a;2025-01-01", "2;b;2025-02-30")
    sender.send(MONDAY, "2;a")
    sender.send(MONDAY, "2;a;", header="due;branch;other\n")
    assert sender.run() == [] and sender.counts() == [2, 0, 3]
    assert caplog.text.count("unreadable or malformed") == 3

    sender.send(MONDAY, header="")
    other = (1, ' b;"\r\n', date(2025, 1, 2), SATURDAY, MONDAY, 1)
    assert_rows_equal(sender.run(), [(1, "a", None, SUNDAY, MONDAY, 3), other])
    sender.send(TUESDAY, "1;a;2025-03-01")
    assert_rows_equal(
        sender.run(), [(1, "a", date(2025, 3, 1), TUESDAY, TUESDAY, 4), other]
    )
    assert (
        sender.counts() == [0, 4, 3]
        and sender.feed.keyless_lines.read().count() == 2
        and stray.exists()
    )


def test_a_delivery_that_breaks_off_is_set_aside_whole(spark, tmp_path):
    sender = Sender(
        spark,
        tmp_path,
        FeedLayout("numbers.csv.gz", "number bigint", ["number"], multiline=False),
    )
    whole = gzip.compress("\n".join(["number", *map(str, range(100_000))]).encode())
    for content in (whole[:-5000], gzip.compress(b"number\n-1")):
        sender.path.write_bytes(content)
        sender.feed.inbox.claim(MONDAY)
    assert sender.run() == [(-1, MONDAY, MONDAY, 1)] and sender.counts() == [0, 1, 1]


def test_a_delivery_that_is_seen_late_takes_its_place_in_time(sender):
    sender.send(SUNDAY, "1;a;")
    sender.send(TUESDAY, "1;b;")
    sender.run()
    sender.send(MONDAY, "1;b;2025-01-01")
    assert_rows_equal(
        sender.run(),
        [(1, "a", None, SUNDAY, MONDAY, 1), (1, "b", None, TUESDAY, TUESDAY, 2)],
    )


def test_a_stop_before_each_lasting_step_neither_loses_nor_repeats_a_line(
    sender, monkeypatch
):
    stopped_at = set()

    def stopping_once(step):
        def attempt(files, *arguments):
            moment = (
                arguments[0],
                arguments[1][:15] if step.__name__ == "write" else arguments[1],
            )
            if moment not in stopped_at and "_claim-draft" not in arguments[0]:
                stopped_at.add(moment)
                raise OSError("stopped on purpose")
            step(files, *arguments)

        return attempt

    sender.send(MONDAY, "1;a;")
    sender.run()
    for step in (storage.Files.move, storage.Files.write):
        monkeypatch.setattr(storage.Files, step.__name__, stopping_once(step))
    with pytest.raises(OSError, match="on purpose"):
        sender.send(TUESDAY, "1;a;2025-01-01")
    for _ in ("claim", "ticket", "staging", "merge", "load", "archive"):
        with pytest.raises((OSError, StreamingQueryException), match="on purpose"):
            sender.run()
    assert sender.run() == [
        (1, "a", date(2025, 1, 1), TUESDAY, TUESDAY, 2)
    ] and sender.counts() == [0, 2, 0]


def test_the_keys_must_be_among_the_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="keys"):
        Sender(spark, tmp_path, FeedLayout("a.csv", "number bigint", ["other"]))
