"""A bigram language model whose counts live in a log-frequency Bloom filter.

Words and pairs of words of the training texts are counted exactly, in buckets
by their hash. A count is stored on a logarithmic scale: the filter holds an
entry for each step up to the count's own. A count is read back by probing step
after step until one is absent. False positives can only raise a count, seldom
by more than a step.

The filter grows with its entries, so they are as exact in a large corpus as in
a small one. It is never gathered in one place, since it may outgrow a worker:
each run of texts sends its distinct words and pairs to the filter's buckets,
and the counts come back to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import mix, slices, word_hashes
from pricelens.session import reliable_checkpoint

#: Bits of the filter for each entry.
ENTRY_BITS = 14
_MARKS = 5
#: The counts at which the steps of the scale begin, each about a tenth above the one before.
SCALE = np.unique(np.ceil(1.1 ** np.arange(400)))
#: How much the word before may count. Each text is scored under all of these weights, which are equally likely.
WEIGHTS = (0.0, 0.01, 0.1, 0.4, 0.8)
#: Bytes of text whose words and pairs are sent to the buckets together.
ASKED_BYTES = 12 << 20
#: Bytes of training text for each bucket of the count.
BUCKET_BYTES = 128 << 20
#: Words that a task gathers before it sends their counts on.
GATHERED = 4_000_000

END, START = np.uint64(0x8F1BBCDCBFA53E0B), np.uint64(0x6C62272E07BB0142)

COUNTS = "bucket int, words binary, word_counts binary, pairs binary, pair_counts binary"
TABLES = "bucket int, words binary, word_counts binary, filter binary"
QUESTIONS = "run string, bucket int, words binary, pairs binary, word_counts binary, filter binary, texts binary"
ANSWERS = "run string, bucket int, word_counts binary, word_steps binary, pair_steps binary, texts binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, their contexts (the words before them), and where each text begins."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    first = first + np.arange(len(first))
    out = np.full(first[-1], END)
    out[np.arange(len(words)) + row] = words
    before = np.empty_like(out)
    before[1:] = out[:-1]
    before[first[:-1]] = START
    return out, before, first


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a word in its context."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that counts an entry; the low half of the hash tells entries of a bucket apart."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def in_buckets(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of hashes by bucket and then by their low half, and where each bucket begins in it."""
    bucket = bucket_of(hashes, buckets)
    order = np.argsort((bucket.astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF)), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def packed(keys: np.ndarray) -> bytes:
    """Sorted numbers of 32 bits as compressed differences, the bytes of equal rank together."""
    steps = np.diff(keys.astype(np.uint32), prepend=np.uint32(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T)
    return len(keys).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    size = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def squeezed(numbers: np.ndarray) -> bytes:
    """The bytes of an array, compressed."""
    return numbers.nbytes.to_bytes(8, "little") + pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def spread_out(data: bytes, kind: type) -> np.ndarray:
    """The array that ``squeezed`` was given."""
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    order = np.argsort(values, kind="stable") if counts is not None else None
    values = np.sort(values) if order is None else values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    if order is None:
        return values[starts], np.diff(np.append(starts, len(values))).astype(np.uint32)
    return values[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def _count(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts words and pairs of a part of the texts, a row for each bucket."""

    def send() -> pa.RecordBatch:
        word, word_count = counted(np.concatenate(words))
        pair, pair_count = counted(np.concatenate(pairs))
        columns: list[list] = [[], [], [], [], []]
        (sorted_words, word_cuts), (sorted_pairs, pair_cuts) = in_buckets(word, buckets), in_buckets(pair, buckets)
        for b in range(buckets):
            w, p = sorted_words[word_cuts[b] : word_cuts[b + 1]], sorted_pairs[pair_cuts[b] : pair_cuts[b + 1]]
            row = (b, word[w].tobytes(), word_count[w].tobytes(), packed(pair[p]), pair_count[p].tobytes())
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        words.clear()
        pairs.clear()
        kinds = [pa.int32(), *[pa.binary()] * 4]
        names = [part.split()[0] for part in COUNTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    words: list[np.ndarray] = []
    pairs: list[np.ndarray] = []
    for whole in batches:
        for batch in slices(whole, "text"):
            word, before, first = tokens(batch.column("text"))
            words += [word, np.full(len(first) - 1, START)]
            pairs.append(pair_hashes(before, word))
            if sum(map(len, pairs)) >= GATHERED:
                yield send()
    if words:
        yield send()


def steps_of(counts: np.ndarray) -> np.ndarray:
    """The step of the scale that each count reaches; 0 for none."""
    return np.searchsorted(SCALE, counts, "right")


def count_at(steps: np.ndarray) -> np.ndarray:
    """The count that a step stands for: the middle of the whole numbers that reach it."""
    low, after = SCALE[np.maximum(steps, 1) - 1], SCALE[np.minimum(np.maximum(steps, 1), len(SCALE) - 1)]
    return np.where(steps > 0, (low + np.maximum(low, after - 1)) / 2, 0.0)


def _marks(keys: np.ndarray, step: int | np.ndarray, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an entry lies in a filter of ``size`` numbers, and the bits that mark it there."""
    x = mix(keys.astype(np.uint64) * np.uint64(1024) + np.asarray(step, np.uint64))
    bits = np.zeros(len(keys), np.uint64)
    for i in range(_MARKS):
        bits |= np.uint64(1) << ((x >> np.uint64(6 * i)) & np.uint64(63))
    return ((x >> np.uint64(32)) % np.asarray(size, np.uint64)).astype(np.int64), bits


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter, in numbers of 64 bits, that holds each key's count."""
    steps = steps_of(counts)
    out = np.zeros(max(1, ceil(int(steps.sum()) * ENTRY_BITS / 64)), np.uint64)
    for step in range(1, int(steps.max(initial=0)) + 1):
        held = keys[steps >= step]
        for i in range(0, len(held), 1 << 20):
            np.bitwise_or.at(out, *_marks(held[i : i + (1 << 20)], step, len(out)))
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each bucket and builds its part of the filter."""
    held: dict[int, list[list[np.ndarray]]] = {}
    kinds = (np.uint64, np.uint32, None, np.uint32)
    for batch in batches:
        for bucket, *blobs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts = held.setdefault(bucket, [[], [], [], []])
            for part, blob, kind in zip(parts, blobs, kinds, strict=True):
                part.append(np.frombuffer(blob, kind) if kind else unpacked(blob))
    for bucket in list(held):
        word, word_count, pair, pair_count = map(np.concatenate, held.pop(bucket))
        word, word_count = counted(word, word_count.astype(np.int64))
        pair, pair_count = counted(pair, pair_count)
        keys = np.concatenate([word.astype(np.uint32), ~pair])  # words and pairs that agree in their low half differ
        bits = build_filter(keys, np.concatenate([word_count, pair_count]))
        row = (bucket, word.tobytes(), word_count.tobytes(), bits.tobytes())
        names = [part.split()[0] for part in TABLES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], schema=pa.schema(zip(names, [pa.int32(), *[pa.binary()] * 3], strict=True)))


@dataclass(frozen=True)
class Filter:
    """The filter, in a part for each of its buckets."""

    numbers: np.ndarray
    begins: np.ndarray

    def steps(self, hashes: np.ndarray, pairs: bool = False) -> np.ndarray:
        """The steps that words or pairs reach."""
        bucket = bucket_of(hashes, len(self.begins) - 1)
        keys = hashes.astype(np.uint32)
        keys = ~keys if pairs else keys
        begin, size = self.begins[bucket], np.diff(self.begins)[bucket]
        steps, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        while len(left):
            at, bits = _marks(keys[left], steps[left] + 1, size[left])
            left = left[(self.numbers[begin[left] + at] & bits) == bits]
            left = left[steps[left] < len(SCALE) - 1]
            steps[left] += 1
        return steps


@dataclass(frozen=True)
class Totals:
    """Tokens and distinct ones of the training texts, and how often the model takes an unseen entry for one seen."""

    tokens: int
    words: int
    false_hits: float


def exact_counts(words: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The counts of the words asked for, 0 for those that are not among the sorted ``words``."""
    if not len(words):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
    return np.where(words[at] == asked, counts[at], 0)


def probabilities(
    totals: Totals, first: np.ndarray, exact: np.ndarray, word: np.ndarray, before: np.ndarray, pair: np.ndarray
) -> list[np.ndarray]:
    """Tokens, known tokens, base score and score of each text.

    ``exact`` holds the exact count of each token; ``word``, ``before`` and ``pair``
    hold the filter's counts of the token, its context and both together. Among
    all words that could follow a context, some count as seen by mistake; the
    context's count is raised by their expected number, so that the
    probabilities of all words still add up to about 1.
    """
    smoothed = totals.tokens + 0.5 * (totals.words + 1)
    n_tokens, begins = np.diff(first), first[:-1]
    known = np.add.reduceat((exact > 0).astype(np.int64), begins)
    base = np.add.reduceat(np.log10(exact + 0.5), begins) - n_tokens * np.log10(smoothed)
    alone, after = (word + 0.5) / smoothed, pair / np.maximum(np.maximum(before, pair) + totals.false_hits * totals.words, 1)
    each = np.stack([np.add.reduceat(np.log10((1 - w) * alone + w * after), begins) for w in WEIGHTS])
    best = each.max(0)
    return [n_tokens, known, base, best + np.log10(np.mean(10 ** (each - best), axis=0))]


def fit_model(training: DataFrame) -> tuple[DataFrame, int, Totals]:
    """Counts the texts of a table; returns the model as a table by bucket, the number of buckets, and totals."""
    total = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * training.sparkSession.sparkContext.defaultParallelism, ceil(total / BUCKET_BYTES))
    parts = training.select("text").mapInArrow(lambda batches: _count(buckets, batches), COUNTS)
    tables = reliable_checkpoint(parts.repartitionById(buckets, F.col("bucket")).mapInArrow(_merge, TABLES))
    sums = tables.mapInArrow(_totals, "tokens long, words long, numbers long, hits double").groupBy().sum().first()
    return tables, buckets, Totals(sums[0] or 0, sums[1] or 0, (sums[3] or 0) / max(sums[2] or 0, 1))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket its tokens and distinct ones, the numbers of its filter, and how many of these an unseen entry would match.

    The mark of a text's start is no token.
    """
    for batch in batches:
        rows = []
        for _, *blobs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            word, count, numbers = (np.frombuffer(blob, kind) for blob, kind in zip(blobs, (np.uint64, np.int64, np.uint64), strict=True))
            hits = float(((np.bitwise_count(numbers) / 64) ** _MARKS).sum())
            rows.append((int(count[word != START].sum()), int((word != START).sum()), len(numbers), hits))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["tokens", "words", "numbers", "hits"])


def _scored(batch: pa.RecordBatch, values: list[np.ndarray]) -> pa.RecordBatch:
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, values)], names=names)


@dataclass(frozen=True)
class Asked:
    """Distinct hashes in the order of their buckets, where each bucket's begin, and the place of each token's hash."""

    hashes: np.ndarray
    cuts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, buckets: int) -> Asked:
        distinct, places = np.unique(hashes, return_inverse=True)
        order, cuts = in_buckets(distinct, buckets)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return cls(distinct[order], cuts, rank[places])


def _ask(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of texts, a row with the texts and a row for each bucket with what is asked of it.

    A run is named by its place, so a task that runs again gives the same rows.
    """
    names = [part.split()[0] for part in QUESTIONS.split(", ")]
    schema = pa.schema(zip(names, [pa.string(), pa.int32(), *[pa.binary()] * 5], strict=True))
    task, number = TaskContext.get().partitionId(), 0
    for whole in batches:
        for batch in slices(whole, "text", ASKED_BYTES):
            word, before, _ = tokens(batch.column("text"))
            words, pairs = Asked.of(np.concatenate([word, before]), buckets), Asked.of(pair_hashes(before, word), buckets)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            run, number = f"{task}-{number}", number + 1
            rows = [(run, (task + number) % buckets, *[None] * 4, sink.getvalue().to_pybytes())]
            for b in range(buckets):
                w, p = (x.hashes[x.cuts[b] : x.cuts[b + 1]] for x in (words, pairs))
                if len(w) or len(p):
                    rows.append((run, b, w.tobytes(), packed(p), *[None] * 3))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Looks up what is asked of each bucket and hands the texts on; the bucket's part of the model comes first."""
    kinds = [pa.string(), pa.int32(), *[pa.binary()] * 4]
    names = [part.split()[0] for part in ANSWERS.split(", ")]
    bucket, words, counts, part = None, np.zeros(0, np.uint64), np.zeros(0, np.int64), Filter(np.zeros(1, np.uint64), np.array([0, 1]))
    nothing = words, counts, part
    for batch in batches:
        for row in range(batch.num_rows):
            run, b, asked, pairs, word_counts, numbers, texts = (c[row].as_py() for c in batch.columns)
            if texts is not None:
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((run, b, *[None] * 3, texts), kinds, strict=True)], names=names)
                continue
            if b != bucket:
                bucket, (words, counts, part) = b, nothing
            if run is None:
                numbers = np.frombuffer(numbers, np.uint64)
                words, counts = np.frombuffer(asked, np.uint64), np.frombuffer(word_counts, np.int64)
                part = Filter(numbers, np.array([0, len(numbers)]))
                continue
            asked, pairs = np.frombuffer(asked, np.uint64), unpacked(pairs).astype(np.uint64)
            found = exact_counts(words, counts, asked), part.steps(asked).astype(np.uint16), part.steps(pairs, pairs=True).astype(np.uint16)
            values = run, b, *map(squeezed, found), None
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)


def _looked_up(rows: DataFrame, tables: DataFrame, buckets: int, totals: Totals, schema: str) -> DataFrame:
    """Scores the texts with the counts that they ask for."""
    # Rows in a fixed order, so that a task that runs again cuts its texts into the same runs.
    questions = rows.sortWithinPartitions("doc_id", "text").mapInArrow(lambda batches: _ask(buckets, batches), QUESTIONS)
    parts = tables.selectExpr(
        "string(null) as run", "bucket", "words", "binary(null) as pairs", "word_counts", "filter", "binary(null) as texts"
    )
    met = parts.union(questions).repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", F.col("run").asc_nulls_first())

    def compute(table: pa.Table) -> pa.Table:
        answers = sorted((r for r in table.to_pylist() if r["texts"] is None), key=lambda r: r["bucket"])
        texts = next(t for t in table.column("texts").to_pylist() if t is not None)
        batch = pa.ipc.open_stream(texts).read_next_batch()
        word, before, first = tokens(batch.column("text"))
        words, pairs = Asked.of(np.concatenate([word, before]), buckets), Asked.of(pair_hashes(before, word), buckets)
        exact, held, pair = (
            np.concatenate([spread_out(r[name], kind) for r in answers])
            for name, kind in (("word_counts", np.int64), ("word_steps", np.uint16), ("pair_steps", np.uint16))
        )
        held, size = count_at(held.astype(np.int64))[words.places], len(word)
        pair = count_at(pair.astype(np.int64))[pairs.places]
        values = probabilities(totals, first, exact[words.places[:size]], held[:size], held[size:], pair)
        return pa.Table.from_batches([_scored(batch, values)])

    return met.mapInArrow(_answer, ANSWERS).groupBy("run").applyInArrow(compute, schema)


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Scores all texts by a model of those for which ``training`` is true.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (by smoothed counts of
    single words) and ``score`` (by the model), both as log10 of a probability.
    A null or empty text is one token, its end. Rows with a null doc_id are
    scored and held out; repeated rows are scored and counted each time.
    """
    rows = documents.select("doc_id", "text", F.coalesce(~training, F.lit(True)).alias("held_out"))
    tables, buckets, totals = fit_model(rows.where("not held_out"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    out = _looked_up(rows, tables, buckets, totals, schema)
    return out.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
