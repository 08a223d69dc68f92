"""Line validation and file classification for the payments feed.

*Files* have ``file_id``, ``file_name`` and ``arrived_at`` in UTC. *Lines* have ``line_id``, ``file_id``,
``payment_id``, ``customer_id``, and the raw strings ``amount`` and ``paid_at``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.feeds import ledger
from tallyline.operators.frames import alias_columns, total
from tallyline.operators.joins import lookup
from tallyline.sources.scratch import materialize

# The feed delivers the previous day's payments under this name.
FILE_NAME = "pagamentos_d-1.csv"

PAYMENT_FIELDS = ("payment_id", "customer_id", "amount", "paid_at")
PAYMENT_SCHEMA = (
    "payment_id bigint, customer_id bigint, amount decimal(18,2), paid_at timestamp_ntz"
)
# When two lines share a payment ID, the later one in this sort order supersedes the earlier one.
LINE_ORDER = ("arrived_at", "file_id", "line_id")

_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``problem`` column: ``amount``, ``paid_at``, ``both``, or null for a valid line.

    Values are not trimmed, and all fields are nullable. Corrupt records, which the CSV reader could not
    parse with the declared schema and preserved in ``unreadable_text``, are flagged as ``layout``.
    """
    if "unreadable_text" not in lines.columns:
        lines = lines.withColumn("unreadable_text", F.lit(None).cast("string"))
    invalid_amount = ~F.col("amount").rlike(_AMOUNT_PATTERN)
    invalid_paid_at = F.isnotnull("paid_at") & ~(
        F.col("paid_at").rlike(_TIMESTAMP_PATTERN) & _parse_paid_at().isNotNull()
    )
    problem = (
        F.when(F.isnotnull("unreadable_text"), "layout")
        .when(invalid_amount, F.when(invalid_paid_at, "both").otherwise("amount"))
        .when(invalid_paid_at, "paid_at")
    )
    return lines.withColumn("problem", problem)


def cast_payment_fields(lines: DataFrame) -> DataFrame:
    """Cast ``amount`` to a decimal and ``paid_at`` to a timestamp without time zone. Expects valid lines."""
    return lines.withColumns({"amount": _parse_amount(), "paid_at": _parse_paid_at()})


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return total(amount).cast("decimal(38,2)")


def classify_files(
    files: DataFrame, lines: DataFrame, file_name: str = FILE_NAME
) -> DataFrame:
    """Add each file's ``intake`` status, ``n_lines``, ``n_malformed`` and, if accepted, ``total_amount``.

    The whole file is quarantined if any line is malformed or the optional ``is_unreadable`` column is true.
    """
    if "is_unreadable" not in files.columns:
        files = files.withColumn("is_unreadable", F.lit(False))
    metrics = {
        "n_lines": F.count("*"),
        "n_malformed": F.count("problem"),
        "sum": sum_amounts(_parse_amount()),
    }
    per_file = validate_lines(lines).groupBy("file_id").agg(*alias_columns(metrics))
    intake = ledger.intake(file_name)
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        "arrived_at",
        intake.alias("intake"),
        F.zeroifnull("n_lines").alias("n_lines"),
        F.zeroifnull("n_malformed").alias("n_malformed"),
        F.when(intake == "accepted", F.zeroifnull("sum")).alias("total_amount"),
    )


def filter_lines_by_intake(
    classified_files: DataFrame, lines: DataFrame, intake: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return lines from files with the given intake status, adding each file's ``arrived_at`` and ``keep`` columns.

    ``classified_files`` must be materialized.
    """
    matching_files = classified_files.filter(F.col("intake") == intake).select(
        "file_id", "arrived_at", *keep
    )
    return lookup(lines, matching_files, ["file_id"])


class PaymentFeed:
    """A set of files and their lines, classified once and reused across reports."""

    def __init__(
        self, files: DataFrame, lines: DataFrame, file_name: str = FILE_NAME
    ) -> None:
        self.files = files
        self.lines = lines
        self._file_name = file_name

    @cached_property
    def judged_files(self) -> DataFrame:
        """The materialized result of :func:`classify_files`."""
        return materialize(classify_files(self.files, self.lines, self._file_name))

    def accepted_lines(self) -> DataFrame:
        """Return the typed lines from accepted files, with ``arrived_at``."""
        return cast_payment_fields(
            filter_lines_by_intake(self.judged_files, self.lines, "accepted")
        )


def _parse_amount() -> Column:
    return F.col("amount").try_cast("decimal(18,2)")


def _parse_paid_at() -> Column:
    return F.col("paid_at").try_cast("timestamp_ntz")
