"""SimHash fingerprints, and a search for all fingerprints within a Hamming radius.

Every run of five words is a term. Its hash votes on each bit of the
fingerprint, as often as the term occurs, and the majority sets the bit; so
texts that share most terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.words import mix, shingle_hashes, slices, word_hashes

BITS = 128
TERM_WORDS = 5
_TERMS_AT_ONCE = 1 << 15
_LOW_BITS = np.uint64(0x0101010101010101)


def text_fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text as hexadecimal digits; all zeros for a text without words."""
    terms, first = shingle_hashes(*word_hashes(texts), TERM_WORDS)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    votes = np.zeros((len(counts), BITS), np.int64)
    for i in range(0, len(terms), _TERMS_AT_ONCE):
        part, owners = terms[i : i + _TERMS_AT_ONCE], owner[i : i + _TERMS_AT_ONCE]
        # Eight bits of a hash are counted at once, one in each byte, for at most 255 terms.
        starts = np.union1d(np.flatnonzero(np.diff(owners, prepend=-1)), np.arange(0, len(part), 255))
        for word in range(BITS // 64):
            bits = mix(part + np.uint64(word))
            for shift in range(8):
                sums = np.add.reduceat((bits >> np.uint64(shift)) & _LOW_BITS, starts)
                np.add.at(votes, (owners[starts], slice(64 * word + shift, 64 * word + 64, 8)), sums[:, None].view(np.uint8))
    packed = np.packbits(2 * votes > counts[:, None], axis=1)
    return [row.tobytes().hex() for row in packed]


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by their fingerprints.

    ``columns`` maps each text column to the name of its fingerprint column. All
    other columns stay. A null text counts as an empty one; repeated rows stay;
    an empty table gives an empty table.
    """
    rest = [f for f in df.schema.fields if f.name not in columns]
    schema = T.StructType([*rest, *(T.StructField(new, T.StringType()) for new in columns.values())])
    names = [f.name for f in rest]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, next(iter(columns))):
                found = [pa.array(text_fingerprints(batch.column(c)), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), *found], names=[*names, *columns.values()]
                )

    return df.select(*names, *columns).mapInArrow(compute, schema)


def halves(fingerprint: Column) -> list[Column]:
    """The fingerprint as two numbers of 64 bits."""
    word = lambda at: F.conv(F.substring(fingerprint, at, 16), 16, -10).cast("long")
    return [word(1), word(17)]


def differing_bits(a: Column, b: Column) -> Column:
    """How many bits two fingerprints differ in."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(halves(a), halves(b), strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1.0 - differing_bits(a, b) / F.lit(float(BITS))


def _tables(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key for each choice of ``blocks - radius`` blocks; hex digits keep blocks whole."""
    digits = BITS // 4 // blocks
    block = [F.substring(fingerprint, i * digits + 1, digits) for i in range(blocks)]
    chosen = list(combinations(range(blocks), blocks - radius))
    return F.array(*(F.concat(F.lit(f"{i}:"), *(block[b] for b in pick)) for i, pick in enumerate(chosen)))


def within_radius(
    queries: DataFrame, fingerprints: DataFrame, radius: int = 6, blocks: int = 8, on: Sequence[str] = ("fingerprint",)
) -> DataFrame:
    """All pairs of a query's fingerprint and a stored one that differ in at most ``radius`` bits.

    Both tables hold a column ``fingerprint``; the result has one row for each
    pair of distinct values, ``query`` and ``fingerprint``, with ``bits``, the
    number of differing bits. Copies share a fingerprint and so add no pairs.
    At most ``radius`` of the ``blocks`` blocks can differ, so the others agree
    in one of the tables; nothing within the radius is missed. A pair is taken
    from the first table that holds it.
    """
    (name,) = on
    left = queries.select(F.col(name).alias("query")).dropna().distinct()
    right = fingerprints.select(F.col(name).alias("fingerprint")).dropna().distinct()
    left = left.select("query", F.explode(_tables(F.col("query"), radius, blocks)).alias("key"))
    right = right.select("fingerprint", F.explode(_tables(F.col("fingerprint"), radius, blocks)).alias("key"))
    bits = differing_bits(F.col("query"), F.col("fingerprint"))
    agreeing = F.array_intersect(
        _tables(F.col("query"), radius, blocks), _tables(F.col("fingerprint"), radius, blocks)
    )
    return (
        left.join(right, "key")
        .where(bits <= radius)
        .where(F.col("key") == agreeing[0])
        .select("query", "fingerprint", bits.alias("bits"))
    )
