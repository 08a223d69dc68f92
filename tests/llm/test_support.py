"""Tests for the executor-side array helpers against pure Python reference implementations."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallyline.llm.support import prefix_filter, tiles, tokens, workers
from tallyline.llm.support.overlap import label_components, find_similar_pairs
from tallyline.llm.support.ragged import RaggedArray, occurrences
from tallyline.llm.support.tables import exclusive_prefix_sum
from tallyline.llm.support.words import WordSpans, mix64, build_shingle_sets
from tests.helpers import collect_tuples
from tests.llm.corpus import is_similar, lowercase_ascii, split_words

TEXT_FRAGMENTS = [
    *"abAZ1 \n\t.,'é\x00́ \u0085 Σ😀",
    "'s",
    "  ",
    "abcdefgh",
    " Ñßÿ",
    " word",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def hash_sets(sets: list[frozenset[int]]) -> RaggedArray:
    values = np.array(
        [element for elements in sets for element in sorted(elements)], np.uint64
    )
    return RaggedArray.from_sizes(
        mix64(values), np.array([len(elements) for elements in sets])
    )


def generate_overlapping_sets(
    rng: random.Random, count: int, size: int
) -> list[frozenset[int]]:
    bases = [rng.sample(range(4 * size), size) for _ in range(4)]
    subsets = [
        rng.sample(rng.choice(bases), rng.randint(size * 3 // 4, size))
        for _ in range(count)
    ]
    return [
        frozenset([*subset, *rng.sample(range(8 * size), rng.randint(0, size // 8))])
        for subset in subsets
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_word_ngrams(texts, length):
    expected = []
    for words in (split_words(lowercase_ascii(text)) for text in texts):
        expected.append(
            {
                tuple(words[i : i + length])
                for i in range(max(len(words) - length + 1, bool(words)))
            }
        )
    actual = build_shingle_sets(
        WordSpans.split(pa.array(["sliced off", *texts])[1:]).by_text, length
    )
    assert actual.sizes.tolist() == [len(shingles) for shingles in expected]
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(actual[a]) & set(actual[b])) == len(expected[a] & expected[b])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    reference = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    tokenizer = tokens._LoadedTokenizer(reference)
    assert tokens._spellings(reference)

    @settings(HYPOTHESIS_SETTINGS, max_examples=400)
    @given(TEXTS_STRATEGY)
    def check_encoding(texts):
        actual = tokenizer.by_word(pa.array(texts, pa.string()))
        assert actual.to_arrow().to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_encoding()


def test_per_word_encoding_rejects_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="word by word"):
        tokens._load_tokenizer(
            tokenizer.to_str(), tokens.TokenizerConfig("prefixed.json", 0, by_word=True)
        )


@pytest.mark.parametrize("count", [1, 5, 150])
def test_similar_pairs_match_brute_force(count):
    rng = random.Random(count)
    sets = [*generate_overlapping_sets(rng, count, 20), frozenset()]
    tile = np.array([rng.randrange(2) for _ in sets])
    expected = {
        (a, b)
        for a, b in combinations(range(count), 2)
        if tile[a] == tile[b] and is_similar(sets[a], sets[b])
    }
    assert (
        set(zip(*find_similar_pairs(hash_sets(sets), tile, Fraction(4, 5)))) == expected
    )


@pytest.mark.parametrize("rare_share", [0, 0.05, 1])
@pytest.mark.parametrize(
    ("size", "percent"),
    [(2, 50), (5, 80), (17, 80), (30, 20), (42, 100), (80, 80), (160, 70), (1400, 80)],
)
def test_candidate_filters_have_no_false_negatives(size, percent, rare_share):
    sets = generate_overlapping_sets(random.Random(size), 100, size)
    threshold = Fraction(percent, 100)
    # Worst case for prefix filtering: drop as many leading elements as the similarity threshold allows.
    sets[:30] = [
        frozenset(sorted(superset)[len(superset) * (100 - percent) // 100 :])
        for superset in sets[30:60]
    ]
    elements = hash_sets(sets)
    n_rare = np.array(
        [sum(x < 8 * size * rare_share for x in values) for values in sets]
    )
    keys, skipped = prefix_filter.prefix_keys(elements, n_rare, threshold)
    order = np.argsort(keys.values)
    set_ids = keys.owners[order]
    bitmaps = prefix_filter.parity_bitmaps(elements, threshold)
    pair_batches = prefix_filter.iter_candidate_pairs(
        keys.values[order],
        elements.sizes[set_ids],
        skipped[order],
        bitmaps.take(set_ids),
        threshold,
    )
    candidates = {
        frozenset(pair)
        for left, right in pair_batches
        for pair in zip(set_ids[left], set_ids[right])
    }
    similar_pairs = {
        frozenset((a, b))
        for a, b in combinations(range(100), 2)
        if is_similar(sets[a], sets[b], percent)
    }
    assert candidates >= similar_pairs
    assert percent < 50 or all(
        is_similar(sets[a], sets[b], percent // 2) for a, b in candidates
    )


def test_frequent_elements_do_not_skew_prefix_keys():
    rng = random.Random(6)
    elements = hash_sets(
        [frozenset(rng.sample(range(2000), 40)) for _ in range(20_000)]
    )

    def get_max_group_size(n_rare: int) -> int:
        keys, _ = prefix_filter.prefix_keys(
            elements, np.full(len(elements), n_rare), Fraction(4, 5)
        )
        assert keys.sizes.mean() < 25
        return np.unique(keys.values, return_counts=True)[1].max()

    assert get_max_group_size(n_rare=0) < 30 and get_max_group_size(n_rare=40) > 400


def test_label_components_handles_long_chains():
    chain = np.array(random.Random(1).sample(range(500), 500))
    edge_batches = [
        (chain[:-1][offset::3], chain[1:][offset::3]) for offset in range(3)
    ]
    assert label_components(502, edge_batches).tolist() == [0] * 500 + [500, 501]


def test_rebatching_does_not_split_groups():
    keys = sorted(random.Random(2).choices(range(30), weights=[50, *[1] * 29], k=200))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=7)
    rebatched = [
        batch["key"].to_pylist()
        for batch in workers._rebatch_by_group(batches, "key", 10)
    ]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))
    assert all(len(batch) <= 10 or len(set(batch)) == 1 for batch in rebatched)


def test_tiles_are_bounded_and_cover_all_in_group_pairs_of_open_members(spark):
    members_df = spark.range(400).selectExpr(
        "id AS member", "if(id < 390, 0, 1) AS group", "id % 9 = 0 AS open"
    )
    rows = (
        tiles.tile_across_blocks(members_df, F.lit(1 / 20))
        .groupBy("tile")
        .agg(F.collect_list("member"))
        .collect()
    )
    covered_pairs = {(a, b) for _, tile in rows for a in tile for b in tile}
    assert covered_pairs >= {
        (a, b) for a in range(0, 400, 9) for b in range(400) if (a < 390) == (b < 390)
    }
    assert max(len(tile) for _, tile in rows) < 60


def test_exclusive_prefix_sum_accumulates_across_key_ranges(spark):
    amounts_df = spark.range(0, 20_000, 1000).selectExpr("id", "id + 1 AS amount")
    expected = [(key, sum(range(1, key, 1000))) for key in range(0, 20_000, 1000)]
    assert (
        sorted(collect_tuples(exclusive_prefix_sum(amounts_df, "id", "amount")))
        == expected
    )


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1),
        max_size=60,
    )
)
@settings(deadline=None)
def test_occurrences_distinguishes_hashes_differing_in_low_bits(hashes):
    batches = occurrences(np.array(hashes, np.uint64), together=7)
    expected = [
        [i for i, other in enumerate(hashes) if other == value]
        for value in sorted(set(hashes))
    ]
    assert [
        batch[i].tolist() for batch in batches for i in range(len(batch))
    ] == expected


@given(
    st.lists(st.lists(st.none() | st.text("ab", max_size=50), max_size=4), max_size=8)
)
@settings(deadline=None)
def test_coalesce_batches_preserves_rows_and_respects_size_limit(batches):
    record_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    coalesced = [
        batch["text"].to_pylist()
        for batch in workers.coalesce_batches(record_batches, 40)
    ]
    assert [text for texts in coalesced for text in texts] == [
        text for texts in batches for text in texts
    ]
    assert all(coalesced) and all(
        len(texts) == 1 or sum(len(text or "") for text in texts) <= 40
        for texts in coalesced
    )
