"""Vectors compressed to short codes: each part of a vector is replaced by its nearest codebook entry.

The codebooks come from a few rounds of assigning parts and averaging them. All
of it is arithmetic on whole numbers, so the codes don't depend on how the rows
are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.vectors import common_length, exact_products, whole_vectors
from pricelens.session import reliable_checkpoint

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

#: Tasks that may share the rows of one label.
LABEL_TASKS = 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the index of the nearest entry, the lower one of equals, and the squared distance."""
    distances = (entries * entries).sum(1) - 2 * exact_products(parts, entries)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(parts)), nearest] + (parts * parts).sum(1)


def first_entries(vectors: DataFrame, scale: int, parts: int, entries: int) -> list[np.ndarray]:
    """The parts of the usable vectors with the smallest ids, one codebook for each part."""
    size = common_length(vectors, "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column("vector"), scale, size)
            ids = batch.column("id").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(whole), pa.list_(pa.int64()))], names=["id", "whole"])

    kept = vectors.select("id", "vector").mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, whole array<long>")
    chosen = [r.whole for r in kept.orderBy(F.asc_nulls_last("id"), "whole").limit(entries).collect()]
    return np.array_split(np.array(chosen, np.int64), parts, axis=1) if chosen else []


def next_entries(vectors: DataFrame, scale: int, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry becomes the mean of the parts nearest to it, rounded down."""
    size, width = sum(b.shape[1] for b in books), max(b.shape[1] for b in books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), len(books[0])), np.int64)
        sums = np.zeros((*counts.shape, width), np.int64)
        for batch in batches:
            _, whole = whole_vectors(batch.column("vector"), scale, size)
            at = 0
            for p, book in enumerate(books):
                part = whole[:, at : at + book.shape[1]]
                at += book.shape[1]
                nearest, _ = nearest_entries(part, book)
                counts[p] += np.bincount(nearest, minlength=len(book))
                np.add.at(sums[p, :, : book.shape[1]], nearest, part)
        used = counts.ravel() > 0
        columns = [np.flatnonzero(used), counts.ravel()[used], list(sums.reshape(-1, width)[used])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], pa.list_(pa.int64()))], names=["entry", "n", "sums"]
        )

    found = vectors.select("vector").mapInArrow(run, "entry long, n long, sums array<long>")
    totals = found.groupBy("entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).collect()
    after = [book.copy() for book in books]
    for entry, n, *sums in totals:
        part, index = divmod(entry, len(books[0]))
        after[part][index] = [total // n for total in sums[: after[part].shape[1]]]
    return after


def vector_codes(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> DataFrame:
    """The code of each vector, with the error that it makes.

    Vectors are multiplied by ``scale``, rounded down and cut into ``parts``.
    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (the
    squared distance to the entries chosen), ``label_error`` (its sum over equal
    labels, null being one) and ``codebooks_sha256``, which names the codebooks.
    Rows whose vector isn't usable (see ``whole_vectors``) or hasn't the most
    common length are left out. Repeated ids are coded one by
    one; with fewer vectors than entries, codebooks are shorter; an empty table
    gives an empty one.
    """
    vectors = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    books = first_entries(vectors, scale, parts, entries)
    for _ in range(rounds if books else 0):
        books = next_entries(vectors, scale, books)
    size = sum(b.shape[1] for b in books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column("vector"), scale, size)
            if not len(rows) or not books:
                continue
            ends = np.cumsum([b.shape[1] for b in books])[:-1]
            coded = [nearest_entries(p, b) for p, b in zip(np.split(whole, ends, axis=1), books, strict=True)]
            codes = np.stack([c for c, _ in coded], axis=1).astype(np.uint8)
            texts = [row.tobytes().hex() for row in codes]
            kept = batch.take(pa.array(rows))
            errors = pa.array(sum(e for _, e in coded))
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("label"), pa.array(texts, pa.string()), errors], names=["id", "label", "code", "error"]
            )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    coded = vectors.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    coded = reliable_checkpoint(coded)
    # A label may hold a third of all rows: they are dealt to several tasks, each with its own copy of the sum.
    sums = coded.groupBy(F.struct("label").alias("of")).agg(F.sum("error").alias("label_error"))
    copies = sums.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(LABEL_TASKS - 1))))
    dealt = coded.withColumn("of", F.struct("label")).withColumn("task", F.pmod(F.xxhash64("id", "code"), F.lit(LABEL_TASKS)).cast("int"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return dealt.join(copies, ["of", "task"]).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
