"""Validate responses from the users service and append their records to the raw log."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.json_values import (
    restore_number_literals,
    is_single_json_value,
    json_integer,
    parse_json_as_strings,
    unwrap,
    wrap_and_parse,
)
from tallyline.operators.frames import compute_once
from tallyline.operators.joins import lookup
from tallyline.operators.ordered import with_window_columns
from tallyline.session import run_concurrently
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.scratch import materialize

LOG_SCHEMA = (
    "raw_id bigint, user_id bigint, json_data string, ingestion_timestamp timestamp_ntz"
)

_APPENDED_SCHEMA = f"response_id bigint, element_no int, {LOG_SCHEMA}"
_REJECTED_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, status_code int, outcome string"
)
_MAX_RAW_ID = 2**63 - 1
# Maximum fraction of the remaining id range that a single append may consume.
_MAX_ID_SHARE = 1e-6


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``outcome`` and its counts of records, distinct ids and records without an id."""
    records = F.coalesce(F.array_compact("elements"), F.array())
    ids = F.transform(records, lambda record: json_integer(record["id"]))
    return (
        _open(responses)
        .withColumn("ids", ids)
        .selectExpr(
            "response_id",
            "outcome",
            "bigint(size(ids)) AS n_records",
            "bigint(size(array_distinct(array_compact(ids)))) AS n_users",
            "bigint(size(ids) - size(array_compact(ids))) AS n_without_id",
        )
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per record, with its ``element_no``, ``user_id`` and full JSON text as ``json_data``.

    A rejected response instead produces a single row with its ``outcome`` and no record.
    """

    def extract_key(record: Column) -> Column:
        return F.when(
            record.isNotNull(), F.struct(json_integer(record["id"]).alias("id"))
        )

    json_records = F.when(
        F.col("outcome") == "ok",
        parse_json_as_strings(F.col("response_body"), "users array<string>")["users"],
    )
    metadata_columns = ["response_id", "fetched_at", "status_code", "outcome"]
    zipped = F.arrays_zip(
        F.transform("elements", extract_key).alias("record"), json_records.alias("text")
    )
    return (
        _open(responses)
        .select(
            *metadata_columns, F.posexplode_outer(zipped).alias("element_no", "element")
        )
        .filter("outcome <> 'ok' OR element.record IS NOT NULL")
        .selectExpr(
            *metadata_columns,
            "element_no",
            "element.record.id AS user_id",
            "element.text AS json_data",
        )
        .withColumn("json_data", restore_number_literals(F.col("json_data")))
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw log's four columns from all Parquet files under a path."""
    return spark.read.schema(LOG_SCHEMA).parquet(path, recursiveFileLookup=True)


class RawLog:
    """Append-only log of all received records. Each append is atomic.

    ``earlier`` is the path of an existing external log to continue. That log is never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, earlier: str | None = None
    ) -> None:
        self._spark = spark
        self._earlier = earlier
        self._appended = BatchTable(
            spark, storage.join(base_path, "users"), _APPENDED_SCHEMA
        )
        self.unusable_responses = BatchTable(
            spark, storage.join(base_path, "unusable_responses"), _REJECTED_SCHEMA
        )

    def read(self) -> DataFrame:
        """Read the full log, which is empty if nothing was ever appended."""
        log = self._appended.read().drop("response_id", "element_no")
        return (
            log.unionByName(read_log(self._spark, self._earlier))
            if self._earlier
            else log
        )

    def append(self, responses: DataFrame) -> DataFrame:
        """Append records from valid responses, report rejected responses, and return the new rows.

        New ids are greater than all existing ones and are ordered by ``response_id``, then ``element_no``.
        """
        batch = self._appended.next_batch()
        bounds = Observation()
        valid_response_id = F.when(F.col("outcome") == "ok", F.col("response_id"))
        observed = explode_responses(responses).observe(
            bounds,
            F.min(valid_response_id).alias("first"),
            F.max(valid_response_id).alias("last"),
            (F.max("element_no") + 1).alias("block"),
        )
        jobs = {"unwrap": partial(materialize, observed), "last id": self._last_id}
        exploded, last_id = run_concurrently(self._spark, jobs).values()
        self.unusable_responses.write(batch, exploded.filter("outcome <> 'ok'"))
        records = _assign_raw_ids(
            exploded.filter("outcome = 'ok'"), after=last_id, **bounds.get
        )
        return self._appended.write(
            batch, records.withColumnRenamed("fetched_at", "ingestion_timestamp")
        )

    def _last_id(self) -> int:
        """Return the highest id. Ids increase with each append, so reading stops at the latest non-empty batch."""
        batch_dfs = (
            self._appended.read([batch]) for batch in reversed(self._appended.batches())
        )
        for df in chain(
            batch_dfs, [read_log(self._spark, self._earlier)] if self._earlier else []
        ):
            if (last_id := df.agg(F.max("raw_id")).first()[0]) is not None:
                return last_id
        return 0


def _open(responses: DataFrame) -> DataFrame:
    """Parse responses, adding ``outcome`` and the users array as ``elements``, with non-objects set to null."""
    is_http_ok = F.col("status_code").eqNullSafe(200)
    body = F.when(is_http_ok, F.col("response_body"))
    wrapper = wrap_and_parse(
        responses.sparkSession, body, "struct<users:array<struct<id:variant>>>"
    )
    parsed = compute_once(responses, "_wrapper", wrapper)
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(~is_single_json_value(F.col("_wrapper")), "bad_json")
        .when(F.isnull("elements"), "no_users")
        .otherwise("ok")
    )
    return parsed.withColumn("elements", unwrap(F.col("_wrapper"))["users"]).withColumn(
        "outcome", outcome
    )


def _assign_raw_ids(
    records: DataFrame,
    after: int,
    first: int | None,
    last: int | None,
    block: int | None,
) -> DataFrame:
    """Add ``raw_id``, reserving ``block`` ids (enough for any response) per response from ``first`` to ``last``.

    Block offsets are derived from the response id, which avoids a shuffle. Response ids are ranked first
    only when they are so sparse that their blocks would waste the id range.
    """

    def build_raw_id(block_index: Column) -> Column:
        return block_index * (block or 0) + F.col("element_no") + F.lit(after + 1)

    if first is None or (last - first + 1) * block <= _MAX_ID_SHARE * (
        _MAX_RAW_ID - after
    ):
        return records.withColumn(
            "raw_id", build_raw_id(F.col("response_id") - F.lit(first))
        )
    ranks = with_window_columns(
        records.select("response_id").distinct(),
        [],
        "response_id",
        running={"rank": F.lit(1)},
    )
    return lookup(records, materialize(ranks), ["response_id"]).withColumn(
        "raw_id", build_raw_id(F.col("rank") - 1)
    )
