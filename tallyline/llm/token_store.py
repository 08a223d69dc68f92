"""Store token ids in ORC files, sorted by document id.

ORC run-length encodes the integers and splits each file into stripes that tasks read independently. Its row index
holds the min and max ``doc_id`` and a Bloom filter for every row group, so a lookup by id can skip whole files,
stripes and row groups based on their metadata.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.support.tables import exclusive_prefix_sum
from tallyline.llm.support.tokens import Encoder, TokenizerConfig
from tallyline.llm.support.workers import map_partitions, split_batches
from tallyline.operators.joins import lookup
from tallyline.session import get_parallelism
from tallyline.sources import storage

STRIPE_BYTES = 16 << 20
INDEX_STRIDE = 1000

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, start bigint"


@dataclass(frozen=True)
class TokenStore:
    """A directory with two ORC tables: ``documents`` (one file per id range) and ``parts`` (each file's token offset).

    ``parts`` is written last, so a partially written store cannot be read.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenization: TokenizerConfig,
        n_files: int | None = None,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> None:
        """Tokenize each document in full and write it to this store, which must not exist yet.

        A null or empty text yields only the end id. Null ids sort first, and rows with duplicate ids are all kept,
        ordered by text hash. Other columns are ignored, and empty input produces an empty store.
        """
        keyed = docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        # Salt with the source partition id so that range partitioning can split a long run of identical rows.
        keyed = keyed.withColumn("origin", F.spark_partition_id())
        partitioned = keyed.repartitionByRange(
            n_files or get_parallelism(self.spark), "doc_id", "tie", "origin"
        )
        encode = partial(_encode_part, encoder=tokenization.encoder(self.spark))
        options = {
            "compression": "zstd",
            "orc.stripe.size": stripe_bytes,
            "orc.row.index.stride": INDEX_STRIDE,
            "orc.rows.between.memory.checks": INDEX_STRIDE,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        encoded = map_partitions(
            partitioned.sortWithinPartitions("doc_id", "tie"), encode, _DOCUMENTS_SCHEMA
        )
        encoded.write.options(**options).orc(self._path("documents"))
        token_counts = (
            self._documents().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        exclusive_prefix_sum(token_counts, "part", "n_tokens").write.orc(
            self._path("parts")
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``."""
        docs = lookup(
            self._documents(),
            self.spark.read.schema(_PARTS_SCHEMA).orc(self._path("parts")),
            ["part"],
        )
        return docs.select(
            "doc_id",
            (F.col("start") + F.col("part_start")).alias("start"),
            "n_tokens",
            "ids",
        )

    def find(self, doc_ids: Iterable[int]) -> DataFrame:
        """Like :meth:`read`, but filtered to ``doc_ids``. Only the row groups that may contain them are decoded."""
        return self.read().filter(F.col("doc_id").isin(list(doc_ids)))

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).orc(self._path("documents"))

    def _path(self, table: str) -> str:
        return storage.join(self.folder, table)


def _encode_part(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.Table]:
    part_id = TaskContext.get().partitionId()
    offset = 0
    for batch in split_batches(batches):
        ids = encoder.encode(batch["text"])
        columns = {
            "part": np.full(len(ids), part_id),
            "part_start": offset + ids.offsets[:-1],
            "n_tokens": ids.sizes,
        }
        yield pa.table({"doc_id": batch["doc_id"], **columns, "ids": ids.to_arrow()})
        offset += len(ids.values)
