"""Jobs that load, reconcile and repair the two replicas. Each overwrites its output tables, so it is idempotent."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.applications.copies import (
    ATTRIBUTES,
    EXPORT_SCHEMA,
    EXPORT_SEPARATORS,
    JOIN_KEY,
    SIDES,
    ReplicaPair,
)
from tallyline.applications.repair import dropped_rows, repair_replica
from tallyline.operators.frames import union_all
from tallyline.operators.reconcile import ITEMIZED, NULL_IN, OVERALL
from tallyline.operators.summaries import (
    error_value_counts,
    inconsistent_rows,
    rows_and_keys,
    scenario_counts,
    verdict_counts,
)
from tallyline.sources.delimited import parse_lines, read_lines
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import Layer, read_table, replace_table

REJECTED_LINES = "rejected_lines"
VALIDATION = "tb_validation"
VALIDATION_ERRORS = "tb_validation_errors"
REPAIRED = "application_record_repaired"
DROPPED = "dropped_rows"

# Grouping column of each verification report.
_SUBJECTS = {
    "totals": "figure",
    "verdicts": OVERALL,
    "scenarios": ITEMIZED,
    "work_phone": "flag_work_phone_lcl",
    "occupation": "occupation_type_gcp",
}


def read_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    read: Callable[[SparkSession, str], DataFrame] = read_lines,
) -> DataFrame:
    """Read each side's CSV files from ``paths`` using ``read``, and union the records with a ``side`` column."""
    return union_all(
        read(spark, path).withColumn("side", F.lit(side))
        for side, path in paths.items()
    )


def load_exports(
    lines_df: DataFrame,
    output: Layer,
    separators: Mapping[str, str] = EXPORT_SEPARATORS,
) -> dict[str, DataFrame]:
    """Write a typed ``raw_<side>`` table per side, and quarantine malformed lines with their text and parse error.

    Returns the written tables by name. Lines from a side with no configured separator are ignored.
    """
    side_dfs = (
        parse_lines(lines_df.filter(F.col("side") == side), EXPORT_SCHEMA, separator)
        for side, separator in separators.items()
    )
    text_if_rejected = F.when(F.isnotnull("problem"), F.col("line_text"))
    parsed_df = materialize(
        union_all(side_dfs).withColumn("line_text", text_if_rejected)
    )

    valid_df = parsed_df.filter("problem IS NULL").select(
        "line_id", "side", "file_name", JOIN_KEY, *ATTRIBUTES
    )
    rejected_df = parsed_df.filter("problem IS NOT NULL").select(
        "line_id", "side", "file_name", "line_text", "problem"
    )
    raw_tables = {
        f"raw_{side}": valid_df.filter(F.col("side") == side) for side in separators
    }
    return output.replace_all({**raw_tables, REJECTED_LINES: rejected_df})


@dataclass(frozen=True)
class ValidationTables:
    """The validation (all rows) and errors (inconsistent rows) tables, each a qualified name or a Parquet path."""

    spark: SparkSession
    validation: str
    errors: str

    @classmethod
    def in_layer(cls, layer: Layer) -> ValidationTables:
        """Create an instance that uses the default table names in ``layer``."""
        return cls(layer.spark, layer.path(VALIDATION), layer.path(VALIDATION_ERRORS))

    def write(self, replicas: ReplicaPair, strict: bool = False) -> DataFrame:
        """Create or replace the validation table, then the errors table derived from it, and return the former."""
        validation_df = replace_table(
            replicas.reconcile(strict=strict).table(), self.validation
        )
        replace_table(inconsistent_rows(validation_df), self.errors)
        return validation_df

    def publish(self, gcp: str, local: str, strict: bool = False) -> DataFrame:
        """Read both replicas by qualified name or path and pass them to :meth:`write`."""
        return self.write(
            ReplicaPair(read_table(self.spark, gcp), read_table(self.spark, local)),
            strict,
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the five verification reports by name, reading only the validation and errors tables."""
        validation_df = read_table(self.spark, self.validation)
        errors_df = read_table(self.spark, self.errors)
        return {
            "totals": rows_and_keys(validation_df, JOIN_KEY),
            "verdicts": verdict_counts(validation_df),
            "scenarios": scenario_counts(errors_df),
            "work_phone": error_value_counts(
                errors_df, "flag_work_phone", NULL_IN.format(SIDES.left), SIDES
            ),
            "occupation": error_value_counts(
                errors_df, "occupation_type", NULL_IN.format(SIDES.right), SIDES
            ),
        }


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the :meth:`ValidationTables.reports` into one table with columns ``report``, ``subject`` and ``qtd``."""
    totals_df = reports["totals"].unpivot(
        [], reports["totals"].columns, "figure", "qtd"
    )
    return union_all(
        df.select(
            F.lit(name).alias("report"),
            F.col(_SUBJECTS[name]).cast("string").alias("subject"),
            "qtd",
        )
        for name, df in {**reports, "totals": totals_df}.items()
    )


def write_reconciliation(
    replicas: ReplicaPair, output: Layer, strict: bool = False
) -> DataFrame:
    """Overwrite the validation table, then the errors table, and return the validation table."""
    return ValidationTables.in_layer(output).write(replicas, strict)


def reconcile_exports(
    lines_df: DataFrame,
    output: Layer,
    separators: Mapping[str, str] = EXPORT_SEPARATORS,
) -> DataFrame:
    """Load both sides' CSV lines, write their reconciliation, and return row counts per error combination."""
    tables = load_exports(lines_df, output, separators)
    return scenario_counts(
        write_reconciliation(ReplicaPair(tables["raw_gcp"], tables["raw_lcl"]), output)
    )


def write_repaired_replica(replicas: ReplicaPair, output: Layer) -> DataFrame:
    """Write the repaired cloud replica and the dropped rows, and return the repaired replica."""
    return output.replace_all(
        {REPAIRED: repair_replica(replicas), DROPPED: dropped_rows(replicas)}
    )[REPAIRED]
