"""Test that sequence packing preserves every document's token IDs and adds little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm import packing, queries
from tallyline.llm.support.tokens import TokenizerConfig, resolve_tokenizer_path
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    read_documents,
)


def reference_packing(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        doc_chunks = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        chunks += [
            (doc_id, start, len(chunk), chunk.tobytes(), len(ids))
            for start, chunk in doc_chunks
        ]
    return chunks


def compute_padding_ratio(chunks: list, capacity: int) -> float:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


def test_largest_differencing_method_on_textbook_example():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(load for load, _ in packing.balance_bins(lengths, 2)) == [14, 16]
    assert sorted(load for load, _ in packing.balance_bins(lengths, 3)) == [8, 11, 11]
    assert [
        len(packing.pack_bins(lengths, capacity)) for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]
    with pytest.raises(ValueError, match="longer"):
        packing.pack_bins(lengths, 7)


@pytest.mark.parametrize("count", [1, 2, 7, 40])
def test_heap_merge_matches_full_tuple_reference(count):
    lengths = random.Random(count).sample(range(1, 10**9), 100)
    partitions = [[0] * (count - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        first, second, *partitions = sorted(
            partitions, key=lambda loads: loads[0] - loads[-1]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    bins = packing.balance_bins(lengths, count)
    assert (
        sorted(sum(lengths[item] for item in items) for _, items in bins)
        == partitions[0]
    )


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(1)
    docs = assign_doc_ids(
        [
            *(generate_text(rng, rng.randrange(40)) for _ in range(300)),
            *EDGE_CASE_TEXTS,
            " a" * 63,
            " a" * 127,
        ]
    )
    docs += [docs[0], (None, "no id"), (1, generate_text(rng, 250_000, 50))]
    tokenizer_config = TokenizerConfig(
        resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1, by_word=True
    )
    packed_df = packing.pack_documents(
        documents(spark, docs), tokenizer_config, capacity=64, pool_tokens=1000
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_packing(docs, 64)
    )
    assert compute_padding_ratio(
        chunks, 64
    ) < 0.02 and "Exchange" not in get_physical_plan(packed_df)

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id] += chunk.ids
    padded = {
        sequence_id: ids + b"\x07\x01\0\0" * (64 - len(ids) // 4)
        for sequence_id, ids in sequences.items()
    }
    assert (
        dict(
            packing.assemble_sequences(packed_df, 64, pad_id=263)
            .select("sequence_id", "ids")
            .collect()
        )
        == padded
    )


def test_assembly_reads_materialized_chunks_to_avoid_repacking(spark, tmp_path):
    packed_df = queries.pack_for_training(
        documents(spark, assign_doc_ids(["one", "two words"])).repartition(1)
    )
    assert "MapInArrow" not in get_physical_plan(packing.assemble_sequences(packed_df))
    packed_df.write.parquet(str(tmp_path / "pieces"))
    materialized_df = spark.read.parquet(str(tmp_path / "pieces"))
    assert (
        packing.assemble_sequences(materialized_df).inputFiles()
        == materialized_df.inputFiles()
    )


def test_handles_empty_input_and_only_full_length_chunks(spark):
    assert queries.pack_for_training(documents(spark, [])).collect() == []
    assert (
        compute_padding_ratio(
            queries.pack_for_training(documents(spark, [(1, " a" * 4095)])).collect(),
            2048,
        )
        == 0
    )


def test_packed_sequences_query_matches_reference(spark, small_dir):
    chunks = queries.packed_sequences(spark, str(small_dir)).collect()
    expected = reference_packing(read_documents(small_dir), 2048)
    assert_rows_equal(
        [chunk[:5] for chunk in chunks],
        [(*span, zlib.crc32(ids), size) for *span, ids, size in expected],
    )
    assert compute_padding_ratio(chunks, 2048) < 0.04
