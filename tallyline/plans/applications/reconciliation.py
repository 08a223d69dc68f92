"""Queries that load, normalize and reconcile the replicas, and summarize the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.applications import jobs, repair
from tallyline.applications.copies import (
    ATTRIBUTES,
    EXPORT_SEPARATORS,
    GCP_RULES,
    JOIN_KEY,
    LOCAL_RULES,
    SIDES,
    ReplicaPair,
)
from tallyline.operators import keys, summaries
from tallyline.operators.frames import union_all
from tallyline.operators.normalize import normalize
from tallyline.operators.reconcile import NULL_IN
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE, load_copies
from tallyline.sources import storage
from tallyline.sources.delimited import read_numbered_records, write_numbered_records
from tallyline.sources.scratch import (
    materialize,
    create_scratch_database,
    create_scratch_dir,
)
from tallyline.sources.tables import Layer, load_table, repartition_if_small, table_path
from tallyline.streaming.reconciliation import StreamingReconciliation
from tallyline.streaming.runner import stream_table


def application_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both CSV exports into typed tables and return the parsed records along with the rejected lines."""
    output_tables = jobs.load_exports(
        _landed_exports(spark, data_dir), _output_layer(spark)
    )
    return union_all(output_tables.values(), fill_missing=True).select(
        "line_id", "side", "problem", JOIN_KEY, *ATTRIBUTES
    )


def application_csv_to_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both CSV exports and count the rows per error combination."""
    return jobs.reconcile_exports(
        _landed_exports(spark, data_dir), _output_layer(spark)
    )


def normalize_scaled_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the GCP replica to the canonical encoding."""
    return normalize(load_table(spark, data_dir, GCP_TABLE), GCP_RULES)


def normalize_local_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the local replica to the canonical encoding."""
    return normalize(load_table(spark, data_dir, LOCAL_TABLE), LOCAL_RULES)


def reconcile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the row-level reconciliation and its error table, and return the reconciliation."""
    return jobs.write_reconciliation(load_copies(spark, data_dir), _output_layer(spark))


def publish_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reconciliation and its errors as catalog tables, and run the five validation reports on them."""
    database = create_scratch_database(spark, "validation")
    for name in (GCP_TABLE, LOCAL_TABLE):
        path = storage.Files(spark, data_dir).qualified(table_path(data_dir, name))
        spark.catalog.createTable(f"{database}.{name}", path, "parquet")
    tables = jobs.ValidationTables(
        spark, f"{database}.{jobs.VALIDATION}", f"{database}.{jobs.VALIDATION_ERRORS}"
    )
    tables.publish(f"{database}.{GCP_TABLE}", f"{database}.{LOCAL_TABLE}")
    return jobs.combine_reports(tables.reports())


def inconsistent_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled rows that have errors, with all their values and verdicts."""
    return summaries.inconsistent_rows(load_copies(spark, data_dir).reconcile().table())


def rows_vs_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reconciliation's rows and distinct ids; duplicate and null ids account for any difference."""
    return keys.result_size(*load_copies(spark, data_dir), JOIN_KEY).toDF(
        "qtd_linhas", "qtd_id"
    )


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consistent and inconsistent rows."""
    unioned_df = keys.union_sides(
        *load_copies(spark, data_dir).normalized(), [JOIN_KEY, *ATTRIBUTES]
    )
    return keys.verdict_totals(
        keys.key_status(
            keys.content_counts(unioned_df, JOIN_KEY, ATTRIBUTES), JOIN_KEY, SIDES
        )
    )


def error_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inconsistent rows per error combination, most frequent first."""
    error_lists = load_copies(spark, data_dir).reconcile().error_lists()
    return summaries.scenario_counts(summaries.inconsistent_rows(error_lists))


def drilldown_work_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the local work-phone flag values for rows where the flag is null in the GCP replica."""
    return _null_drilldown(load_copies(spark, data_dir), "flag_work_phone", SIDES.left)


def drilldown_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the GCP occupation values for rows where the occupation is null in the local replica."""
    return _null_drilldown(load_copies(spark, data_dir), "occupation_type", SIDES.right)


def repair_gcp_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a GCP replica deduplicated by id and backfilled from the local replica."""
    return jobs.write_repaired_replica(
        load_copies(spark, data_dir), _output_layer(spark)
    )


def repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per error before and after a simulated repair, largest reduction first."""
    replicas = load_copies(spark, data_dir)
    return repair.compare_error_counts(
        replicas, materialize(repair.repair_replica(replicas))
    )


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replicas as two streams until all available data is processed, and return each id's status."""
    streams = ReplicaPair(
        *(
            stream_table(spark, table_path(data_dir, name))
            for name in (GCP_TABLE, LOCAL_TABLE)
        )
    )
    reconciliation = StreamingReconciliation(
        *streams.normalized(),
        JOIN_KEY,
        ATTRIBUTES,
        SIDES,
        create_scratch_dir(spark, "live-copies"),
    )
    reconciliation.start(interval=None).awaitTermination()
    return reconciliation.read()


def _null_drilldown(replicas: ReplicaPair, column: str, side: str) -> DataFrame:
    return summaries.error_value_counts(
        replicas.reconcile([column]).weighted_table(),
        column,
        NULL_IN.format(side),
        SIDES,
    )


def _landed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = repartition_if_small(
        load_table(spark, data_dir, "application_csv_lines")
    )
    landing_dir = create_scratch_dir(spark, "exports")
    paths = {side: storage.join(landing_dir, side) for side in EXPORT_SEPARATORS}
    for side, path in paths.items():
        write_numbered_records(lines_df.filter(F.col("side") == side), path)
    return jobs.read_exports(spark, paths, read_numbered_records)


def _output_layer(spark: SparkSession) -> Layer:
    return Layer(spark, create_scratch_dir(spark, "applications"))
