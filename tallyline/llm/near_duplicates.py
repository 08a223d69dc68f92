"""Near-duplicate document detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each value matches between
two sets with probability equal to their Jaccard similarity, so a signature needs half the permutations of plain
MinHash. Documents that match on an entire band share an LSH bucket and are then compared on their full shingle sets.

Candidate pairs are never materialized. Documents with identical shingle sets are collapsed to one representative.
The remaining candidates are grouped by the minimum ID they share a bucket with and compared block by block, which
connects a large cluster of near duplicates in linear time. Buckets that still span multiple connected components are
then searched exhaustively, so no edge within a bucket is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support import tiles
from tallyline.llm.support.overlap import (
    threshold_to_fraction,
    label_components,
    find_similar_pairs,
)
from tallyline.llm.support.ragged import RaggedArray
from tallyline.llm.support.tables import store, unwrap, nest_doc_columns
from tallyline.llm.support.words import (
    FINGERPRINT_COLUMNS,
    WordSpans,
    compute_fingerprints,
    mix64,
    random_numbers,
    build_shingle_sets,
)
from tallyline.llm.support.workers import map_groups, map_texts
from tallyline.operators.components import components_from_edges
from tallyline.operators.joins import lookup

BLOCK_SIZE = 1024

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, set_high bigint, set_low bigint, buckets array<bigint>"
_EDGE_SCHEMA = "a bigint, b bigint"
_SHINGLE_SCHEMA = (
    "row_no bigint, group bigint, component bigint, size bigint, shingles array<bigint>"
)
_COMPARE_BATCH_SIZE = 64


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hasher with the similarity threshold and LSH banding parameters.

    Text is split on whitespace, with A-Z lowercased. A document is represented by its set of ``shingle_words``-grams,
    or by a single shingle if it has fewer words. With the default bands, the false negative rate is about 1 in 100,000
    at a similarity of 0.8 and 1 in a billion at 0.85. A lower threshold requires fewer ``permutations_per_band``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    permutations_per_band: int = 4
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Estimate the probability that two documents with this similarity share no bucket."""
        return (1 - similarity ** (2 * self.permutations_per_band)) ** self.bands

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle set of each text."""
        return build_shingle_sets(WordSpans.split(texts).by_text, self.shingle_words)

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return the minimum and maximum permuted shingle for each permutation and set. Sets must be non-empty."""
        shingles = mix64(shingle_sets.values).astype(np.uint32)
        permutations = random_numbers(
            self.seed, 2 * self.bands * self.permutations_per_band
        ).astype(np.uint32)
        signatures = np.empty((len(permutations) // 2, len(shingle_sets), 2), "<u4")
        permuted = np.empty_like(shingles)
        for (multiplier, shift), min_max in zip(
            permutations.reshape(-1, 2), signatures, strict=True
        ):
            np.multiply(shingles, multiplier | 1, out=permuted)
            permuted += shift
            min_max[:, 0] = np.minimum.reduceat(permuted, shingle_sets.offsets[:-1])
            min_max[:, 1] = np.maximum.reduceat(permuted, shingle_sets.offsets[:-1])
        return signatures

    def buckets(self, shingle_sets: RaggedArray) -> RaggedArray:
        """Return one bucket hash per signature band for each set. Empty sets have no buckets."""
        is_nonempty = shingle_sets.sizes > 0
        signatures = self.signatures(shingle_sets.take(is_nonempty)).view("<u8")[
            :, :, 0
        ]
        salted = mix64(
            signatures ^ random_numbers(self.seed + 1, len(signatures))[:, None]
        )
        band_hashes = salted.reshape(
            self.bands, self.permutations_per_band, is_nonempty.sum()
        ).sum(axis=1)
        return RaggedArray.from_sizes(
            band_hashes.T.ravel().view(np.int64), is_nonempty * self.bands
        )


def find_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum ID in the row's connected component, and ``kept`` is true if the row has that ID.
    Texts with no words never match. Neither do rows with a null ID, which have a null component and are kept. Rows
    that share an ID are treated as one document with the edges of all their texts. Texts are compared in full, and
    the similarity threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = store(
        map_texts(
            texts, lambda batch: _compute_signatures(batch, hashing), _SIGNATURE_SCHEMA
        )
    )

    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = eligible.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with_first_id = lookup(
        eligible,
        store(id_ranges.filter("first < last").drop("last")),
        FINGERPRINT_COLUMNS,
        "left",
        sparse=True,
    )
    is_duplicate = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    duplicate_edges = with_first_id.filter(is_duplicate).selectExpr(
        "first AS a", "doc_id AS b"
    )

    collisions = _find_bucket_collisions(with_first_id.filter(~is_duplicate))
    edge_finder = _EdgeFinder(
        _get_candidate_texts(texts, collisions), hashing, block_size
    )
    components = components_from_edges(
        duplicate_edges.unionByName(edge_finder.near_least_mate())
    )
    labelled = _relabel_components(
        signatures.selectExpr("doc_id", "n_shingles", "doc_id AS component"), components
    )
    if not (
        cross_edges := store(edge_finder.across_components(collisions, components))
    ).isEmpty():
        labelled = _relabel_components(labelled, components_from_edges(cross_edges))
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "component <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the original rows that :func:`find_near_duplicates` marks as ``kept``, deduplicated on ID and text."""
    id_counts = (
        find_near_duplicates(docs, hashing)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = store(id_counts.filter("NOT kept OR count > 1").drop("count"))
    joined = lookup(
        nest_doc_columns(docs, doc_id=F.col("doc_id").cast("long")),
        duplicate_ids,
        ["doc_id"],
        "left",
        sparse=True,
    )
    unique_docs = joined.filter("kept IS NULL").select("doc")
    if duplicate_ids.filter("kept").isEmpty():
        return unwrap(unique_docs)
    deduplicated = (
        joined.filter("kept")
        .groupBy("doc_id", "doc.text")
        .agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    )
    return unwrap(unique_docs.unionByName(deduplicated.select("doc")))


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component mapping, leaving unmatched values unchanged."""
    joined = lookup(df, components.toDF("component", "least"), ["component"], "left")
    return joined.withColumn("component", F.coalesce("least", "component")).drop(
        "least"
    )


def _compute_signatures(docs: pa.RecordBatch, hashing: MinMaxHash) -> pa.Table:
    shingle_sets = hashing.shingles(docs["text"])
    columns = {
        "n_shingles": shingle_sets.sizes,
        **compute_fingerprints(shingle_sets),
        "buckets": hashing.buckets(shingle_sets).to_arrow(),
    }
    return pa.table({"doc_id": docs["doc_id"], **columns})


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Materialize one row per ``member`` of each shared ``bucket``, with the bucket's minimum ID as ``pivot``."""
    entries = signatures.select(
        F.explode("buckets").alias("bucket"), F.col("doc_id").alias("member")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("member").alias("pivot"), F.max("member").alias("last")
    )
    return store(
        lookup(
            entries,
            store(id_ranges.filter("pivot < last").drop("last")),
            ["bucket"],
            sparse=True,
        )
    )


def _get_candidate_texts(texts: DataFrame, collisions: DataFrame) -> DataFrame:
    """Materialize the ``text`` of each ``member`` of a shared bucket, with its minimum ``pivot`` as ``group``."""
    min_pivots = store(collisions.groupBy("member").agg(F.min("pivot").alias("group")))
    candidates = lookup(
        texts.selectExpr("doc_id AS member", "text"),
        min_pivots,
        ["member"],
        sparse=True,
    ).distinct()
    return store(candidates.withColumn("n_bytes", F.octet_length("text")))


@dataclass(frozen=True)
class _EdgeFinder:
    """Two-pass search for edges (``a``, ``b``) between candidates. Each pass returns a spanning forest per tile."""

    candidates: DataFrame
    hashing: MinMaxHash
    block_size: int

    def near_least_mate(self) -> DataFrame:
        skewed_groups = tiles.find_skewed_groups(
            self.candidates, tiles.text_block_fraction(self.block_size)
        )
        return self._links(
            tiles.tile_within_blocks(self.candidates, skewed_groups, deals=2),
            node="member",
        )

    def across_components(
        self, collisions: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find edges between different components that share a bucket.

        Buckets are grouped by their minimum component ID, so a text is shuffled once per group, not once per band.
        """
        labelled = store(
            _relabel_components(
                collisions.selectExpr("bucket", "member", "member AS component"),
                components,
            )
        )
        component_ranges = labelled.groupBy("bucket").agg(
            F.min("component").alias("group"), F.max("component").alias("last")
        )
        mixed_buckets = store(component_ranges.filter("group < last").drop("last"))
        if mixed_buckets.isEmpty():
            return components.toDF("a", "b").limit(0)
        members = store(
            lookup(labelled, mixed_buckets, ["bucket"]).drop("bucket").distinct()
        )

        # The members of a group's largest component need not be compared with each other.
        component_sizes = members.groupBy("group", "component").count()
        largest_components = store(
            component_sizes.groupBy("group").agg(
                F.max_by("component", "count").alias("largest")
            )
        )
        flagged_members = lookup(members, largest_components, ["group"]).withColumn(
            "open", F.expr("component <> largest")
        )
        texts = flagged_members.join(self.candidates.drop("group"), "member")
        texts = store(texts.withColumn("row_no", F.monotonically_increasing_id()))
        tiled = tiles.tile_across_blocks(
            self._hopeful(texts), tiles.text_block_fraction(self.block_size)
        )
        return self._links(tiled, node="component")

    def _hopeful(self, texts: DataFrame) -> DataFrame:
        """Prune texts in skewed groups that share too few shingles with the group's other components.

        These texts cannot produce new edges. This shrinks a large group that only shares a passage, in linear time.
        """
        skewed_groups = tiles.find_skewed_groups(
            texts.filter("open"), tiles.text_block_fraction(self.block_size)
        )
        if skewed_groups.isEmpty():
            return texts
        skewed_texts = lookup(texts, skewed_groups, ["group"], "left_semi")
        shingle_sets = map_texts(
            skewed_texts,
            partial(_compute_shingles, hashing=self.hashing),
            _SHINGLE_SCHEMA,
        )
        exploded = shingle_sets.select(
            "row_no",
            "size",
            "group",
            "component",
            F.explode("shingles").alias("shingle"),
        )
        by_shingle = exploded.groupBy("group", "shingle").agg(
            (F.min("component") < F.max("component")).alias("crosses")
        )
        shared_shingles = store(by_shingle.filter("crosses").drop("crosses"))
        overlap_counts = (
            lookup(exploded, shared_shingles, ["group", "shingle"], "left_semi")
            .groupBy("row_no", "size")
            .count()
        )

        threshold = threshold_to_fraction(self.hashing.threshold)
        eligible = overlap_counts.filter(
            F.col("count") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        non_skewed_texts = lookup(texts, skewed_groups, ["group"], "left_anti")
        return non_skewed_texts.unionByName(
            lookup(texts, store(eligible.select("row_no")), ["row_no"], "left_semi")
        )

    def _links(self, tiled: DataFrame, node: str) -> DataFrame:
        nodes = tiled.select("tile", F.col(node).alias("node"), "text")
        return map_groups(
            nodes,
            "tile",
            partial(_build_spanning_forest, hashing=self.hashing),
            _EDGE_SCHEMA,
            _COMPARE_BATCH_SIZE,
        )


def _compute_shingles(texts: pa.RecordBatch, hashing: MinMaxHash) -> pa.Table:
    shingle_sets = hashing.shingles(texts["text"])
    with_size = pa.table(texts).append_column("size", pa.array(shingle_sets.sizes))
    return with_size.append_column(
        "shingles", shingle_sets.holding(shingle_sets.values.view(np.int64)).to_arrow()
    )


def _build_spanning_forest(tiled: pa.RecordBatch, hashing: MinMaxHash) -> pa.Table:
    """Link each node to the minimum node of its connected component within the tile.

    The edges must be deterministic even though a retried task receives its rows in a different order. The next stage
    may read output from several attempts, and a mix of two different forests may not connect the same nodes.
    """
    shingle_sets = hashing.shingles(tiled["text"])
    nodes = tiled["node"].to_numpy()
    similar_pairs = find_similar_pairs(
        shingle_sets, tiled["tile"].to_numpy(), threshold_to_fraction(hashing.threshold)
    )
    labels = label_components(len(nodes), [similar_pairs])
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return pa.table({"a": min_nodes[labels], "b": nodes}).filter(
        min_nodes[labels] != nodes
    )
