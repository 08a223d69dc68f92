"""Discover the paths and types seen over time in a column of JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json_values import (
    json_members,
    json_type,
    unwrap,
    wrap_and_parse,
)
from tallyline.operators.frames import compute_once, union_all
from tallyline.sources.scratch import checkpoint


def path_inventory(df: DataFrame, json_col: str, timestamp_col: str) -> DataFrame:
    """Return the row count and the first and last seen times for each ``json_path`` and ``json_type``.

    Nested objects are traversed to any depth; arrays are not. Rows are first counted by schema, and only
    one object per schema is flattened, one nesting level per pass.
    """
    parsed = compute_once(
        df, "_wrapper", wrap_and_parse(df.sparkSession, F.col(json_col))
    )
    values = compute_once(parsed, "value", unwrap(F.col("_wrapper")))
    schemas = values.groupBy(
        F.unhex(F.sha2(F.schema_of_variant("value"), 256)).alias("shape")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
        F.any_value("value").alias("value"),
    )
    metadata_cols = ["shape", "n_rows", "first_seen", "last_seen"]

    levels = []
    objects = schemas.withColumn("json_path", F.lit(None).cast("string"))
    while not levels or not objects.isEmpty():
        members = objects.select(
            *metadata_cols,
            "json_path",
            F.explode(json_members(F.col("value"))).alias("key", "value"),
        )
        path = F.concat_ws(".", "json_path", "key").alias("json_path")
        levels.append(
            checkpoint(
                members.select(
                    *metadata_cols,
                    path,
                    json_type(F.col("value")).alias("json_type"),
                    "value",
                )
            )
        )
        objects = levels[-1].filter("json_type = 'object'")

    # A key containing a dot can produce the same path as two nested keys, so deduplicate to count each row once.
    return (
        union_all(levels)
        .drop("value")
        .distinct()
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
