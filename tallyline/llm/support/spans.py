"""Span replacement in document text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support.workers import make_text_udf


def replace_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Replace the code points from each span's ``start`` to its ``end`` (exclusive) with its ``replacement``.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's replacement.
    """
    return docs.withColumn(
        "text",
        make_text_udf(docs.sparkSession, _replace_in_batch, "string")(
            F.col("text"), spans
        ),
    )


def _replace_in_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.list_value_length(spans).fill_null(0).to_numpy() > 0
    rewritten = [
        _replace_in_text(texts[row].as_py(), spans[row].as_py())
        for row in np.flatnonzero(has_spans)
    ]
    return pc.replace_with_mask(
        texts, pa.array(has_spans), pa.array(rewritten, texts.type)
    )


def _replace_in_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
