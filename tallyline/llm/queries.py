"""Named queries that run each operator with production settings on the ``documents`` table of a data directory.

When an operator returns texts, spans or token ids, its query reports a digest of them, so that results are small
enough to store and compare between runs.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    decontamination,
    licenses,
    line_dedup,
    lm_scoring,
    packing,
    pii,
    quality,
    sharding,
)
from tallyline.llm.near_duplicates import MinMaxHash, find_near_duplicates
from tallyline.llm.support.ragged import RaggedArray
from tallyline.llm.support.tables import text_or_empty
from tallyline.llm.support.tokens import TokenizerConfig, resolve_tokenizer_path
from tallyline.llm.support.workers import map_partitions
from tallyline.llm.token_store import TokenStore
from tallyline.sources import storage
from tallyline.sources.scratch import create_scratch_dir
from tallyline.sources.tables import load_table, repartition_if_small

N_SHARDS = 24
SEQUENCE_LENGTH = 2048


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone number counts, along with all its PII spans."""
    kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        F.array_max("pii_spans.score").alias("max_score"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level checks."""
    evaluated = quality.evaluate_quality(
        _documents(spark, data_dir), "source", carry=["doc_id"]
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    scores = lm_scoring.score_documents(_documents(spark, data_dir))
    names = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    return scores.withColumns(
        {name: F.col("matches")[length] for length, name in enumerate(names)}
    ).drop("matches")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to 24 evenly sized shards, and read back each document's shard and slot."""
    path = storage.join(create_scratch_dir(spark, "shards"), "documents")
    return sharding.write_shards(
        load_table(spark, data_dir, "documents"), path, N_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        _documents(spark, data_dir), MinMaxHash(shingle_words=2)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a 2,048-token training sequence and a checksum of its token ids."""
    chunks = pack_for_training(load_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the ``benchmark`` table by matched words and matched items."""
    matches = decontamination.find_contamination(
        _documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, returning each document's cleaned text and removed line numbers."""
    cleaned = line_dedup.remove_similar_lines(
        _documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn(
        "removed_lines", F.array_join(F.col("removed_lines").cast("array<string>"), ",")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses detected in each document and their most restrictive category."""
    return licenses.scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("license_ids", ",").alias("license_ids"),
        "license_category",
        "is_license_text",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC files, and read back each document's start offset, token count and checksum."""
    token_store = TokenStore(spark, create_scratch_dir(spark, "tokens"))
    tokenizer_config = TokenizerConfig(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True
    )
    token_store.write(load_table(spark, data_dir, "documents"), tokenizer_config)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_partitions(
        token_store.read(), lambda batches: map(_with_checksums, batches), schema
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents using the byte-level training vocabulary, returning the chunks and their token ids."""
    tokenizer_config = TokenizerConfig(
        resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1, by_word=True
    )
    return packing.pack_documents(docs, tokenizer_config, SEQUENCE_LENGTH)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "documents"))


def _with_checksums(batch: pa.RecordBatch) -> pa.Table:
    ids = RaggedArray.from_arrow(batch["ids"])
    checksums = [zlib.crc32(ids[row].astype("<u4")) for row in range(len(ids))]
    return pa.table(batch).append_column("ids_crc32", pa.array(checksums, pa.int64()))
