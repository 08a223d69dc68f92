"""Detect licences by hashing their canonicalized text.

Canonicalization removes differences that the SPDX matching guidelines ignore: case, whitespace, punctuation, list
markers, copyright lines and spelling variants. The resulting digests are hash-joined to a catalogue, so matches are
exact and a licence with modified terms does not match. Because a licence is often only part of a document, each
paragraph and line is looked up as well as the full text. All steps use native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.known_licenses import CATEGORIES, build_license_catalogue
from tallyline.llm.support.tables import store, unwrap, text_or_empty, nest_doc_columns
from tallyline.operators.frames import compute_once
from tallyline.operators.joins import fits_broadcast, lookup

# Maps spelling variants to their canonical form. Applied after whitespace and punctuation have been removed.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright:?[ \t]*+(?:\(c\)|©|[0-9<\[])|\(c\)[ \t]*+[0-9]|©)[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}(?=\n|\z))?"
)
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-h]|i{1,3}|iv)[.)](?=[ \t]++\p{L})"


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize a text, preserving its line breaks."""
    without_copyright = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), rf"\n{_LINE_PREFIX}{_COPYRIGHT_LINE}", ""
    )
    without_list_markers = F.regexp_replace(
        without_copyright, rf"\n{_LINE_PREFIX}{_LIST_MARKER}", "\n"
    )
    return F.regexp_replace(without_list_markers, r"[^a-z\p{L}\p{N}\n&]++", "")


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the canonicalized text."""
    return _hash_canonical_text(canonicalize_lines(text))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Annotate each document with the licences that match its full text, a whole paragraph or a whole line.

    ``catalogue`` has the columns ``license_id``, ``category`` (one of ``CATEGORIES``) and ``text``, and defaults to
    :func:`build_license_catalogue`. The added columns are ``license_ids``, sorted; ``license_category``, the most
    restrictive matched category, or null if nothing matches; and ``is_license_text``, true if the full text matches.
    A null or empty text matches nothing. Each row's result depends only on its full text, regardless of its id.
    Existing columns with the same names are overwritten. Empty input produces empty output.
    """
    known_digests = _hash_catalogue(
        build_license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    rows = nest_doc_columns(
        docs, text=text_or_empty(), text_key=F.unhex(F.md5(text_or_empty()))
    )

    canonical = compute_once(
        rows.drop("doc"), "canonical", canonicalize_lines(F.col("text"))
    )
    # The full text is at index 0. If it has no blank lines it is also the only paragraph, and is hashed only once.
    passages = F.concat(
        F.array("canonical"), F.split("canonical", "\n\n"), F.split("canonical", "\n")
    )
    hashed = canonical.select(
        "text_key", F.posexplode(F.array_distinct(passages)).alias("index", "passage")
    )
    hashed = compute_once(
        hashed, "digest", _hash_canonical_text(F.col("passage"))
    ).drop("passage")

    matches = hashed.join(
        (
            F.broadcast(known_digests)
            if fits_broadcast(known_digests)
            else known_digests.hint("shuffle_hash")
        ),
        "digest",
    )
    licenses_by_text = matches.groupBy("text_key").agg(
        F.sort_array(F.collect_set("license_id")).alias("license_ids"),
        F.max_by(
            "category", F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
        ).alias("license_category"),
        (F.min("index") == 0).alias("is_license_text"),
    )
    return unwrap(
        lookup(
            rows.drop("text"),
            store(licenses_by_text),
            ["text_key"],
            "left",
            sparse=True,
        ),
        license_ids=F.coalesce("license_ids", F.array()),
        license_category=F.col("license_category"),
        is_license_text=F.coalesce("is_license_text", F.lit(False)),
    )


def _hash_catalogue(catalogue: DataFrame) -> DataFrame:
    digests = catalogue.select(
        canonical_digest(F.col("text")).alias("digest"), "license_id", "category"
    )
    return store(
        digests.filter(F.col("digest") != _hash_canonical_text(F.lit(""))).distinct()
    )


def _hash_canonical_text(canonical: Column) -> Column:
    """Join lines, normalize spellings and hash the result. Lines are joined first because a phrase may span lines."""
    normalized = F.replace(canonical, F.lit("\n"), F.lit(""))
    for variant, replacement in SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(replacement))
    return F.sha2(normalized, 256)
