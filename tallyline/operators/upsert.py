"""Upsert rows into a target table that may contain duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all target rows for each source key with its single source row.

    ``change_type`` is ``inserted``, ``updated``, ``unchanged`` if the key's only target row was identical, or
    ``kept`` for keys not in the source. ``source`` must be materialized.
    """
    values = F.struct(*[column for column in source.columns if column != key])
    existing = target.groupBy(key).agg(
        F.count("*").alias("_rows"), F.any_value(values).alias("_values")
    )
    change_type = (
        F.when(F.isnull("_rows"), "inserted")
        .when((F.col("_rows") == 1) & F.equal_null("_values", values), "unchanged")
        .otherwise("updated")
    )
    upserted = source.join(existing, key, "left").select(
        *source.columns, change_type.alias("change_type")
    )
    unmatched = lookup(target, source.select(key), [key], "left_anti", sparse=True)
    retained = unmatched.withColumn("change_type", F.lit("kept"))
    return upserted.unionByName(retained)
