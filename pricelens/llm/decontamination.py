"""Finds benchmark items in training texts.

The items form a BM25 inverted index whose scores are shares of an item's
highest possible one. Every passage of every text is a query. As in block-max
WAND, a passage is skipped if it holds only terms that can't reach the threshold
together, and each block of items has an upper bound per term; only blocks whose
bounds add up to the threshold are scored. What passes is confirmed word by
word, for the item's question and for its answer. Items of a few words are found
where all their words stand in a row. Case makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import shingle_hashes, slices, word_hashes

K1, B = 1.2, 0.75
#: The share of an item's highest score that a passage needs.
THRESHOLD = 0.6
#: The shares of the question's runs of three words and of the answer's words that a passage needs.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.7, 0.5
#: Items with fewer words have to occur word for word.
LEAST_WORDS = 5
BLOCK_ITEMS = 8
#: Bytes of items that one index holds; more items make more indexes, each searched in turn.
INDEX_BYTES = 1 << 20

LEAKS = "doc_id long, item_id long, word long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class Index:
    """An inverted index of items; postings are in order of term, then item."""

    item_ids: list[int]
    terms: np.ndarray
    needed: np.ndarray  # terms of which a passage must hold one to reach the threshold
    bounds: np.ndarray  # of each term in each block
    starts: np.ndarray  # of each term's postings in each block
    items: np.ndarray
    scores: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    stride: int


@dataclass(frozen=True)
class Items:
    """Benchmark items in the form in which texts are searched for them."""

    index: Index | None
    #: For each number of words below ``LEAST_WORDS``, the hashes of such items in order, and their ids.
    short: dict[int, tuple[np.ndarray, list[int | None]]]


def prepare(item_ids: list[int], texts: list[str]) -> Items:
    """Items without words are never found; one with a null id is reported with it."""
    words, first = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())))
    rows = [(i, words[a:b]) for i, a, b in zip(item_ids, first, first[1:], strict=False) if b > a]
    short = {}
    for size in range(1, LEAST_WORDS):
        same = [(shingle_hashes(w, np.array([0, size]), size)[0][0], i) for i, w in rows if len(w) == size]
        same.sort(key=lambda item: item[0])
        if same:
            short[size] = np.array([h for h, _ in same], np.uint64), [i for _, i in same]
    return Items(build_index([(i, w) for i, w in rows if len(w) >= LEAST_WORDS]), short)


def build_index(rows: list[tuple[int, np.ndarray]]) -> Index | None:
    """Indexes items given by their ids and the hashes of their words; None if there are none."""
    if not rows:
        return None
    lengths = np.array([len(w) for _, w in rows])
    terms, of = np.unique(np.concatenate([w for _, w in rows]), return_inverse=True)
    items = np.repeat(np.arange(len(rows)), lengths)
    pairs, counts = np.unique(of * len(rows) + items, return_counts=True)
    term, item = pairs // len(rows), pairs % len(rows)
    holding = np.bincount(term)
    idf = np.log(1 + (len(rows) - holding + 0.5) / (holding + 0.5))
    scores = idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    scores /= np.bincount(item, scores)[item]
    blocks = ceil(len(rows) / BLOCK_ITEMS)
    cell = term * blocks + item // BLOCK_ITEMS
    bounds = np.zeros(len(terms) * blocks, np.float32)
    np.maximum.at(bounds, cell, scores.astype(np.float32))
    order = np.lexsort((scores, item))
    sums = np.cumsum(scores[order])
    before = np.concatenate([[0], sums[np.flatnonzero(np.diff(item[order]))]])
    needed = np.zeros(len(terms), bool)
    needed[term[order][sums - before[item[order]] >= THRESHOLD - 1e-6]] = True
    tail = [max(3, len(w) // 5) for _, w in rows]
    return Index(
        [i for i, _ in rows],
        terms,
        needed,
        bounds.reshape(len(terms), blocks),
        np.searchsorted(cell, np.arange(len(terms) * blocks + 1)),
        item,
        scores,
        [np.unique(_threes(w[:-t] if len(w) - t >= 3 else w)) for (_, w), t in zip(rows, tail, strict=True)],
        [np.unique(w[-t:]) for (_, w), t in zip(rows, tail, strict=True)],
        int(lengths.max()),
    )


def _threes(words: np.ndarray) -> np.ndarray:
    return shingle_hashes(words, np.array([0, len(words)]), 3)[0]


Leak = tuple[int, int | None, int, float, float, float]


def find_leaks(texts: pa.Array, items: Items) -> list[Leak]:
    """For each text and item it holds: row, item_id, first word of the passage, score, and both overlaps."""
    words, first = word_hashes(pc.utf8_lower(texts))
    if not len(words):
        return []
    long = _long_leaks(words, first, items.index) if items.index else []
    return sorted(long + _short_leaks(words, first, items.short), key=lambda leak: leak[0])


def _short_leaks(words: np.ndarray, first: np.ndarray, short: dict[int, tuple[np.ndarray, list[int | None]]]) -> list[Leak]:
    """Where each text first holds each item of a few words."""
    best: dict[tuple[int, int | None], int] = {}
    for size, (hashes, item_ids) in short.items():
        runs, begins = shingle_hashes(words, first, size)
        for at in np.flatnonzero(np.isin(runs, hashes)):
            text = int(np.searchsorted(begins, at, "right")) - 1
            low, high = np.searchsorted(hashes, runs[at], "left"), np.searchsorted(hashes, runs[at], "right")
            for item in item_ids[low:high]:
                best.setdefault((text, item), int(at - begins[text]))
    return [(text, item, word, 1.0, 1.0, 1.0) for (text, item), word in best.items()]


def _long_leaks(words: np.ndarray, first: np.ndarray, index: Index) -> list[Leak]:
    """Items that passages hold by their score and overlaps.

    Passages are twice as long as the longest item and overlap by half, so each
    occurrence of an item lies within one. The best passage counts.
    """
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[term] == words
    halves = np.cumsum([0, *-(-counts // index.stride)])
    half = halves[row] + (np.arange(len(words)) - first[row]) // index.stride
    worth = np.zeros(halves[-1] + 2, bool)
    worth[half[known & index.needed[term]]] = True
    worth[:-1] |= worth[1:]  # a passage is two halves, named by the first
    known &= worth[half] | worth[half - 1]
    half, term = half[known], term[known]
    begins = half > halves[row[known]]  # also part of the passage that starts half a passage earlier
    passage = np.concatenate([half, half[begins] - 1])
    if not len(passage):
        return []
    pairs = np.sort(passage * len(index.terms) + np.concatenate([term, term[begins]]))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    ends = [*starts[1:], len(passage)]
    best: dict[tuple[int, int], tuple[float, ...]] = {}
    step = max(1, (1 << 22) // index.bounds.shape[1] // (2 * index.stride))
    for i in range(0, len(starts), step):
        low, high = starts[i], ends[min(i + step, len(starts)) - 1]
        sums = np.add.reduceat(index.bounds[term[low:high]], starts[i : i + step] - low, axis=0)
        for p, block in np.argwhere(sums >= THRESHOLD):
            own = term[starts[i + p] : ends[i + p]] * index.bounds.shape[1] + block
            at = np.concatenate([np.arange(a, b) for a, b in zip(index.starts[own], index.starts[own + 1], strict=True)])
            base = block * BLOCK_ITEMS
            scores = np.bincount(index.items[at] - base, index.scores[at])
            for item in np.flatnonzero(scores >= THRESHOLD):
                place = passage[starts[i + p]]
                text = int(np.searchsorted(halves, place, "right")) - 1
                begin = int(place - halves[text]) * index.stride
                span = words[first[text] + begin : min(first[text] + begin + 2 * index.stride, first[text + 1])]
                question = float(np.isin(index.questions[base + item], _threes(span)).mean())
                answer = float(np.isin(index.answers[base + item], span).mean())
                if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP:
                    key, found = (text, base + item), (float(scores[item]), question, answer, -begin)
                    best[key] = max(best.get(key, found), found)
    return [(t, index.item_ids[i], -int(b), s, q, a) for (t, i), (s, q, a, b) in sorted(best.items())]


def indexes(benchmark: DataFrame) -> Iterator[Items]:
    """All items of a table with ``item_id`` and ``text``, in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = ceil(total / INDEX_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        yield prepare([r["item_id"] for r in rows], [r["text"] for r in rows])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and each benchmark item that it holds.

    ``word`` is the first word of the passage. Null and empty texts hold
    nothing; repeated rows are reported as often as they occur; without
    documents or items the result is empty.
    """
    spark, found = documents.sparkSession, None
    for index in indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def compute(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = [part.split()[0] for part in LEAKS.split(", ")]
            for whole in batches:
                for batch in slices(whole, "text"):
                    leaks = find_leaks(batch.column("text"), shared.value)
                    if leaks:
                        rows, *rest = zip(*leaks, strict=True)
                        ids = batch.column("doc_id").take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rest)], names=names)

        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, LEAKS)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], LEAKS) if found is None else found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def compute(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    keep = np.ones(batch.num_rows, bool)
                    keep[[leak[0] for leak in find_leaks(batch.column("text"), shared.value)]] = False
                    yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(compute, documents.schema)
    return documents
