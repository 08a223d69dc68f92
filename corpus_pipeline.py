"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns, regardless of their names. Every stage processes full texts and returns empty output for empty input.

Null and empty texts are dropped in the first stage; later stages would pass them through and pack them as a single
EOS token. A row with a null source is evaluated individually, and a row with a null id is never treated as a duplicate.
The third stage keeps one row per repeated (id, text) pair. The 0.8 similarity threshold is inclusive, and the lowest
id is kept.
"""

from __future__ import annotations

import argparse
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontamination, line_dedup, near_duplicates, quality
from tallyline.llm.packing import assemble_sequences
from tallyline.llm.queries import SEQUENCE_LENGTH, pack_for_training
from tallyline.session import build_session
from tallyline.sources import storage
from tallyline.sources.scratch import create_scratch_dir, scratch_scope
from tallyline.sources.tables import Layer, load_table, repartition_if_small, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return quality.filter_by_quality(repartition_if_small(docs), host="source")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left empty, and update ``n_chars``."""
    return line_dedup.keep_new_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates (five-word shingle similarity >= 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with an item in the data directory's ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk's token ids, checksum and sequence position."""
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, results: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each output as Parquet for the next stage to read.

    Checkpoints last for the lifetime of the application unless ``results`` specifies a persistent directory, in which
    case an interrupted run resumes after its last completed stage. Use a new directory if the data or a stage changes.
    """
    results = results or create_scratch_dir(spark, "corpus")
    input_path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        # Key each checkpoint by a hash of its input path so it is never reused for a different input.
        attempts = Layer(
            spark,
            storage.join(
                results, name, hashlib.sha256(input_path.encode()).hexdigest()[:16]
            ),
        )
        completed = attempts.names()
        output_path = attempts.path(completed[0] if completed else uuid.uuid4().hex)
        if not completed:
            with scratch_scope(spark):
                stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                    output_path
                )
        input_path = output_path
    return spark.read.parquet(input_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--results",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        "tallyline corpus pipeline"
    )
    assemble_sequences(
        run(spark, args.data, args.results), SEQUENCE_LENGTH
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
