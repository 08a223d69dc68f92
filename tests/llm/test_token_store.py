"""Tests for the token store's ORC round trip and data skipping on lookups."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyline.llm import queries
from tallyline.llm.support.tokens import TokenizerConfig, resolve_tokenizer_path
from tallyline.llm.token_store import INDEX_STRIDE, TokenStore
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    read_documents,
)


@pytest.fixture
def tokenization() -> TokenizerConfig:
    return TokenizerConfig(resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)


def reference_token_layout(docs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    rows = []
    offset = 0
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return rows


def test_round_trip_preserves_tokens_and_order(spark, tmp_path, tokenization):
    rng = random.Random(1)
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(rng, 20) for _ in range(200)),
            generate_text(rng, 20_000),
        ]
    )
    docs = [(None, "no id"), docs[0], *docs]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rng.sample(docs, len(docs))), tokenization, n_files=5)
    assert_rows_equal(store.read(), reference_token_layout(docs))

    tables = [
        orc.read_table(file) for file in sorted((tmp_path / "documents").glob("*.orc"))
    ]
    assert [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()] == [
        doc_id for doc_id, _ in docs
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, []), tokenization)


def test_indexes_and_bloom_filters_prune_stripes(spark, tmp_path, tokenization):
    docs_df = spark.range(12_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(docs_df, tokenization, n_files=1, stripe_bytes=1 << 16)
    (file,) = (tmp_path / "documents").glob("*.orc")
    assert (
        orc.ORCFile(file).nstripes > 1
        and orc.ORCFile(file).row_index_stride == INDEX_STRIDE
    )

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = store._documents().filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert (count_scanned_rows(9000), count_scanned_rows(9001)) == (INDEX_STRIDE, 0)
    assert [row.doc_id for row in store.find([9000, 9001]).collect()] == [9000]


def test_round_trip_handles_empty_input(spark, tmp_path, tokenization):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenization)
    assert store.read().collect() == []


def test_stored_token_ids_query(spark, small_dir):
    rows = reference_token_layout(sorted(read_documents(small_dir)))
    expected = [
        (*row, zlib.crc32(np.array(token_ids, "<u4"))) for *row, token_ids in rows
    ]
    assert_rows_equal(queries.stored_token_ids(spark, str(small_dir)), expected)
