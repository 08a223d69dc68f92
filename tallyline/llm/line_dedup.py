"""Remove lines that are near-duplicates of any earlier line in the corpus, using an exact set-similarity join.

Each line is treated as a set of words, split on whitespace with A-Z lower-cased. Lines with identical sets are
deduplicated first. The remaining sets are sorted by ascending word frequency and grouped by their prefix words, or
by pairs of prefix words when those are frequent. Length, positional and bitmap filters prune the candidates in each
group, and the few that remain are verified on their full sets. Words are identified by 64-bit hashes.

One earlier match is enough to remove a line, so the full list of pairs is never materialized. A first pass within
blocks removes most of a large cluster in linear time. A second compares each remaining line with all its candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support import tiles
from tallyline.llm.support.frequencies import WordFrequencies, quantize_counts
from tallyline.llm.support.overlap import (
    threshold_to_fraction,
    label_components,
    find_similar_pairs,
)
from tallyline.llm.support.prefix_filter import (
    iter_candidate_pairs,
    parity_bitmaps,
    prefix_keys,
    prefix_lengths,
)
from tallyline.llm.support.ragged import RaggedArray
from tallyline.llm.support.tables import (
    index_range,
    let,
    store,
    unwrap,
    nest_doc_columns,
)
from tallyline.llm.support.words import (
    FINGERPRINT_COLUMNS,
    WordSpans,
    compute_fingerprints,
)
from tallyline.llm.support.workers import map_groups, map_texts
from tallyline.operators.frames import union_all
from tallyline.operators.joins import lookup

THRESHOLD = 0.8
BLOCK_SIZE = 1024

# Line ids sort in corpus order. The version is a checksum of the text that distinguishes rows with the same doc_id.
_LINE_ID_TYPE = "struct<doc_id: bigint, version: int, line: int>"
_DOCUMENT_KEY = ["doc_id", "version"]
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_LINE_SIGNATURE_SCHEMA = (
    f"member {_LINE_ID_TYPE}, set_high bigint, set_low bigint, size int, bitmap binary,"
    " keys array<bigint>, skips array<int>, n_rare int"
)
# Shorter keys are cheaper to shuffle, and key collisions only add extra candidates.
_KEY_BITS = 40
# A prefix index entry is much smaller than a line, so the block size is multiplied by this factor for entries.
_ENTRIES_PER_LINE = 4
_FILTER_BATCH_SIZE = 50_000
_VERIFY_BATCH_SIZE = 256


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    min_words: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. An earlier line counts even if it is
    itself removed. Lines with fewer than ``min_words`` distinct words are ignored, so blank lines are kept. The added
    columns are ``n_lines``, ``n_removed`` and ``removed_lines``, the zero-based numbers of the removed lines.

    A null text stays null and has no lines. Rows with a null id cannot be ordered and are left unchanged. Rows with
    the same id are ordered by text hash; if the hashes are also equal, they all get the same result. Existing columns
    with the same names as the added ones are overwritten. Empty input produces empty output.
    """
    text = F.col("doc.text")
    n_newlines = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"), F.lit(""))
    )
    return unwrap(
        _with_deduplicated_text(docs, threshold, min_words, block_size),
        "text",
        n_lines=F.when(text != "", n_newlines + 1).otherwise(0).cast("long"),
        n_removed=F.zeroifnull(F.array_size("removed")).cast("long"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def keep_new_lines(
    docs: DataFrame, threshold: float = THRESHOLD, min_words: int = 1
) -> DataFrame:
    """Deduplicate like :func:`remove_similar_lines`, but add no columns and drop rows that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for texts that had lines removed.
    """
    is_unchanged = F.isnull("removed")
    deduped = _with_deduplicated_text(docs, threshold, min_words, BLOCK_SIZE).filter(
        is_unchanged | F.col("text").rlike(_WORD_CHAR_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return unwrap(deduped, "text")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unwrap(
        deduped,
        "text",
        n_chars=F.when(is_unchanged, F.col("doc.n_chars")).otherwise(length),
    )


def _with_deduplicated_text(
    docs: DataFrame, threshold: float, min_words: int, block_size: int
) -> DataFrame:
    """Return each row as a ``doc`` struct with its deduplicated ``text`` and ``removed`` line numbers (null if none)."""
    rows = nest_doc_columns(
        docs, doc_id=F.col("doc_id").cast("long"), version=F.hash("text")
    )
    texts = rows.select(*_DOCUMENT_KEY, "doc.text").filter("doc_id IS NOT NULL")
    duplicate_ids = (
        _SimilaritySelfJoin(
            texts, threshold_to_fraction(threshold), max(min_words, 1), block_size
        )
        .later_matches()
        .select("member.*")
    )
    removed = store(
        duplicate_ids.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("line")).alias("removed")
        )
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), "removed"), lambda i: lines[i]
        )

    deduped_text = F.array_join(
        let(F.split("doc.text", "\n"), drop_duplicate_lines), "\n"
    )
    joined = lookup(rows, removed, _DOCUMENT_KEY, "left", sparse=True)
    return joined.withColumn("text", F.nvl2("removed", deduped_text, "doc.text"))


@dataclass(frozen=True)
class _SimilaritySelfJoin:
    """Set-similarity self-join over the lines of ``texts``. The ``member`` column always holds a line id."""

    texts: DataFrame
    threshold: Fraction
    min_words: int
    block_size: int

    def later_matches(self) -> DataFrame:
        """Return the id (``member``) of every line that matches an earlier line. Ids may appear more than once."""
        frequencies = self.texts.sparkSession.sparkContext.broadcast(
            WordFrequencies.of(self.texts)
        )
        entries_per_block = _ENTRIES_PER_LINE * self.block_size
        builder = _LineSignatureBuilder(
            frequencies, self.threshold, self.min_words, rare_below=entries_per_block
        )
        signatures = store(map_texts(self.texts, builder, _LINE_SIGNATURE_SCHEMA))
        frequencies.destroy()

        exact_groups = signatures.groupBy(*FINGERPRINT_COLUMNS).agg(
            F.min("member").alias("first"), F.count("*").alias("count")
        )
        joined = lookup(
            signatures,
            store(exact_groups.filter("count > 1").drop("count")),
            FINGERPRINT_COLUMNS,
            "left",
            sparse=True,
        )
        is_exact_duplicate = F.coalesce(F.col("first") < F.col("member"), F.lit(False))
        exploded = joined.filter(~is_exact_duplicate).select(
            "*", F.posexplode("keys").alias("index", "group")
        )
        key_exprs = ["group", "skips[index] AS skipped", "index < n_rare AS rare"]
        entries = exploded.selectExpr("member", "size", "bitmap", *key_exprs)

        block_fraction = F.lit(1 / entries_per_block)
        skewed_groups = tiles.find_skewed_groups(
            entries.filter("NOT rare"), block_fraction
        )
        clusters = store(
            self._circles(tiles.tile_within_blocks(entries, skewed_groups))
        )
        primary_clusters = store(
            clusters.groupBy("member").agg(F.min("group").alias("group"))
        )
        candidates = self._with_text(primary_clusters)
        first_pass_matches = self._match_at_home(candidates)

        def flag_unmatched(members: DataFrame) -> DataFrame:
            flagged = lookup(
                members,
                first_pass_matches.withColumn("open", F.lit(False)),
                ["member"],
                "left",
            )
            return flagged.fillna({"open": True})

        if not skewed_groups.isEmpty():
            skewed_entries = store(
                flag_unmatched(lookup(entries, skewed_groups, ["group"], "left_semi"))
            )
            clusters = store(
                clusters.unionByName(
                    self._circles(
                        tiles.tile_across_blocks(skewed_entries, block_fraction)
                    )
                )
            )
            if not (
                new_members := store(
                    clusters.select("member").subtract(
                        primary_clusters.select("member")
                    )
                )
            ).isEmpty():
                candidates = candidates.unionByName(
                    self._with_text(new_members), allowMissingColumns=True
                )
        second_pass_matches = self._match_open(
            flag_unmatched(clusters), primary_clusters, candidates.drop("group")
        )
        return union_all(
            [
                joined.filter(is_exact_duplicate).select("member"),
                first_pass_matches,
                second_pass_matches,
            ]
        )

    def _circles(self, tiled: DataFrame) -> DataFrame:
        """Cluster each tile's candidate pairs into connected components, with the earliest line id as ``group``."""
        cluster_fn = partial(_cluster_candidates, threshold=self.threshold)
        entries = tiled.select(
            "tile",
            "member.*",
            "size",
            "skipped",
            "bitmap",
            *{"open"} & set(tiled.columns),
        )
        return map_groups(
            entries,
            "tile",
            cluster_fn,
            f"group {_LINE_ID_TYPE}, member {_LINE_ID_TYPE}",
            _FILTER_BATCH_SIZE,
        ).distinct()

    def _match_at_home(self, lines: DataFrame) -> DataFrame:
        """Find and materialize the lines with a match in their own block of their primary (earliest) cluster."""
        skewed_groups = tiles.find_skewed_groups(
            lines, tiles.text_block_fraction(self.block_size)
        )
        return store(self._verify(tiles.tile_within_blocks(lines, skewed_groups)))

    def _match_open(
        self, clusters: DataFrame, primary_clusters: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Compare each unmatched (``open``) line with all earlier lines in its clusters.

        Clusters whose earliest lines share a primary cluster are merged, so a line is shuffled once, not once per word.
        """
        cutoffs = (
            clusters.filter("open AND member > group")
            .groupBy("group")
            .agg(F.max("member").alias("last_open"))
        )
        pending_clusters = store(
            cutoffs.join(primary_clusters.toDF("group", "home"), "group", "left")
        )
        if pending_clusters.isEmpty():
            return primary_clusters.select("member").limit(0)
        members = lookup(clusters, pending_clusters, ["group"]).filter(
            "member <= last_open"
        )
        merged = members.selectExpr(
            "coalesce(home, group) AS group", "member", "open"
        ).distinct()
        lines = store(merged.join(candidates, "member"))
        return self._verify(
            tiles.tile_across_blocks(lines, tiles.text_block_fraction(self.block_size))
        )

    def _with_text(self, members: DataFrame) -> DataFrame:
        doc_keys = store(members.select("member.*").drop("line").distinct())
        docs = lookup(self.texts, doc_keys, _DOCUMENT_KEY, "left_semi", sparse=True)
        lines = docs.select(
            *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "text")
        )
        keyed_lines = lines.select(
            F.struct(*_DOCUMENT_KEY, "line").alias("member"), "text"
        ).dropDuplicates(["member"])
        return store(
            members.join(keyed_lines, "member").withColumn(
                "n_bytes", F.octet_length("text")
            )
        )

    def _verify(self, tiled: DataFrame) -> DataFrame:
        lines = tiled.select("tile", "member", "text")
        verify_fn = partial(_find_duplicate_lines, threshold=self.threshold)
        return map_groups(
            lines, "tile", verify_fn, f"member {_LINE_ID_TYPE}", _VERIFY_BATCH_SIZE
        )


@dataclass(frozen=True)
class _LineSignatureBuilder:
    """Computes the per-line signatures used by the candidate filters.

    Approximate frequencies are sufficient, as long as every line uses the same word ordering.
    ``n_rare`` is the number of leading prefix words that occur fewer than ``rare_below`` times in the corpus.
    """

    frequencies: Broadcast[WordFrequencies]
    threshold: Fraction
    min_words: int
    rare_below: int

    def __call__(self, docs: pa.RecordBatch) -> pa.Table:
        frequency_levels = self.frequencies.value.levels
        lines, line_counts = WordSpans.split(docs["text"]).by_line()
        vocabulary, codes = np.unique(lines.values, return_inverse=True)
        frequency_order = np.argsort(frequency_levels(vocabulary), kind="stable")
        ranks = lines.holding(np.argsort(frequency_order)[codes]).distinct_codes()

        is_eligible = ranks.sizes >= self.min_words
        word_sets = ranks.holding(vocabulary[frequency_order][ranks.values]).take(
            is_eligible
        )
        prefixes = word_sets.heads(prefix_lengths(word_sets.sizes, self.threshold))
        n_rare = prefixes.holding(
            frequency_levels(prefixes.values) < quantize_counts(self.rare_below)
        ).sums()
        keys, skips = prefix_keys(word_sets, n_rare, self.threshold)
        by_document = RaggedArray.from_sizes(is_eligible, line_counts)
        doc_keys = docs.select(_DOCUMENT_KEY).take(by_document.owners[is_eligible])
        columns = {
            "member": doc_keys.append_column(
                "line", pa.array(by_document.positions[is_eligible])
            ).to_struct_array(),
            "size": word_sets.sizes,
            "keys": keys.holding(keys.values >> (64 - _KEY_BITS)).to_arrow(),
            "skips": keys.holding(skips).to_arrow(),
            "n_rare": n_rare,
            "bitmap": parity_bitmaps(word_sets, self.threshold).to_binary(),
        }
        return pa.table(columns | compute_fingerprints(word_sets))


def _cluster_candidates(entries: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    tile, size, skipped = (
        entries[name].to_numpy() for name in ("tile", "size", "skipped")
    )
    candidates = iter_candidate_pairs(
        tile,
        size,
        skipped,
        RaggedArray.from_binary(entries["bitmap"], np.uint64),
        threshold,
    )
    if "open" in entries.column_names:
        is_unmatched = entries["open"].to_numpy(zero_copy_only=False)
        candidates = (
            np.stack(pair)[:, is_unmatched[pair[0]] | is_unmatched[pair[1]]]
            for pair in candidates
        )
    labels = label_components(len(entries), candidates)

    clustered_indices = np.flatnonzero(np.bincount(labels)[labels] > 1)
    line_ids = (
        entries.select([*_DOCUMENT_KEY, "line"])
        .take(clustered_indices)
        .to_struct_array()
    )
    order = _argsort_line_ids(line_ids)
    line_ids = line_ids.take(order)
    _, first_indices, inverse = np.unique(
        labels[clustered_indices][order], return_index=True, return_inverse=True
    )
    return pa.table(
        {"group": line_ids.take(first_indices[inverse]), "member": line_ids}
    )


def _find_duplicate_lines(lines: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    lines = lines.take(_argsort_line_ids(lines["member"]))
    _, duplicate_indices = find_similar_pairs(
        WordSpans.split(lines["text"]).by_text.distinct(),
        lines["tile"].to_numpy(),
        threshold,
    )
    return pa.table(
        {"member": lines["member"].take(np.flatnonzero(np.bincount(duplicate_indices)))}
    )


def _argsort_line_ids(line_ids: pa.StructArray) -> np.ndarray:
    return np.lexsort([field.to_numpy() for field in reversed(line_ids.flatten())])
