"""Spans found in texts: finding them per row, masking them, and digests to compare them by.

A span is a kind with the code points where it starts and ends (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.columns import with_computed
from pricelens.llm.words import slices

Span = tuple[str, int, int]
Finder = Callable[[pa.Array], list[list[Span]]]

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType(), False),
            T.StructField("start", T.LongType(), False),
            T.StructField("end", T.LongType(), False),
        ]
    ),
    False,
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def with_spans(df: DataFrame, find: Finder, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replaces the text column by what ``find`` finds in it; all other columns stay.

    An input column with the name of the new one gives way to it. Null and
    empty texts have no spans.
    """

    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in find(texts)], _ARROW_SPANS)

    return with_computed(df, text, spans, SPANS, rows)


def masked(text: str, spans: Sequence[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def with_masked_text(df: DataFrame, find: Finder, text: str = "text") -> DataFrame:
    """The table with all spans masked in its text column; a null text stays null."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                column = batch.column(text)
                hidden = [
                    masked(value.as_py(), spans) if spans else value.as_py()
                    for value, spans in zip(column, find(column), strict=True)
                ]
                at = batch.schema.get_field_index(text)
                yield batch.set_column(at, text, pa.array(hidden, column.type))

    return df.mapInArrow(compute, df.schema)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Columns that sum up spans: counts of the given kinds, their hash, and all spans as text."""
    listed = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    found = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(found) - F.size(F.array_remove(found, kind)) for kind in kinds]
    counts = [count.cast("long").alias(f"n_{kind}") for count, kind in zip(counts, kinds, strict=True)]
    return [*counts, F.sha2(joined(listed), 256).alias("base_sha256"), joined(spans).alias("spans")]
