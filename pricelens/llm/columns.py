"""Columns computed from a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelens.llm.words import slices


def with_computed(
    df: DataFrame, text: str, name: str, kind: T.DataType, compute: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replaces the column ``text`` by ``name``, which ``compute`` makes from it; all other columns stay.

    An input column with the new name gives way to the new one.
    """
    rest = [f for f in df.schema.fields if f.name not in (text, name)]
    names = [f.name for f in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                columns = [*(batch.column(n) for n in names), compute(batch.column(text))]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, name])

    return df.select(*names, text).mapInArrow(run, T.StructType([*rest, T.StructField(name, kind)]))
