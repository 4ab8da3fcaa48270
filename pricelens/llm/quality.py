"""A quality classifier that learns from overlapping heuristics instead of labels.

Seven labellers object to documents, each for a reason of its own. How often each
combination of objections occurs in the whole corpus tells how far each labeller can
be trusted (expectation-maximisation over a hidden true label). The resulting
probabilities are the labels on which a linear scorer of hashed byte pairs is
trained; it then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.words import mix, shingle_hashes, slices, text_bytes, word_hashes

#: Documents that the scorer is trained on at most, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 5_000
FEATURES = 2048
_BUCKETS = 16
_HASHED = FEATURES - 7 * _BUCKETS
_SCALE = 20
THRESHOLD = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*+/<=>@[\\]^_`{|}~!")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".?!")] = True
_PAIRS = (mix(np.arange(65536, dtype=np.uint64)) % np.uint64(_HASHED)).astype(np.int64)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[at[1:]] - sums[at[:-1]]


@dataclass(frozen=True)
class Traits:
    """What the labellers look at, one value for each text."""

    words: np.ndarray
    symbols: np.ndarray
    letters: np.ndarray
    word_bytes: np.ndarray
    stops: np.ndarray
    bars: np.ndarray
    repeats: np.ndarray  # share of words that equal the one before
    fresh: np.ndarray  # share of word pairs that are new to the text


def traits(texts: pa.Array) -> Traits:
    """Measures all texts of a column."""
    data, at = text_bytes(texts)
    words, first = word_hashes(texts)
    count = np.diff(first)
    solid = np.maximum(_sums(~_SPACE[data], at), 1)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[first[:-1][count > 0]] = False
    pairs, begin = shingle_hashes(words, first, 2)
    owners = np.repeat(np.arange(len(count)), np.diff(begin))
    distinct = np.bincount(owners[np.unique(pairs ^ mix(owners.astype(np.uint64) + np.uint64(1)), return_index=True)[1]], minlength=len(count))
    each = np.maximum(count, 1)
    return Traits(
        count,
        _sums(_SYMBOL[data], at) / solid,
        _sums(_LETTER[data], at) / solid,
        solid / each,
        _sums(_STOP[data], at) / each,
        _sums(data == ord("|"), at) / each,
        _sums(same, first) / each,
        distinct / np.maximum(np.diff(begin), 1),
    )


def objections(t: Traits) -> np.ndarray:
    """A row for each text and a column for each labeller, true where it takes the text for bad."""
    long = t.words >= 20
    return np.stack(
        [
            t.symbols > 0.05,
            t.letters < 0.86,
            t.bars > 0.2,
            (t.word_bytes < 2) | (t.word_bytes > 14),
            long & (t.stops < 1 / 200),
            t.repeats > 0.1,
            long & (t.fresh < 0.5),
        ],
        axis=1,
    )


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of a good document for each combination of objections.

    Each labeller has its own chances to object to good and to bad documents.
    They start low for good ones and even for bad ones, and are then fitted to
    the counts.
    """
    objecting = patterns.astype(float)
    chances = np.array([[0.02], [0.5]]).repeat(patterns.shape[1], 1)
    prior = np.array([0.8, 0.2])
    good = np.ones(len(patterns))
    for _ in range(rounds):
        scores = np.log(chances) @ objecting.T + np.log(1 - chances) @ (1 - objecting.T) + np.log(prior)[:, None]
        good = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
        shares = np.stack([good, 1 - good]) * counts
        chances = (shares @ objecting + [[0.02], [0.5]]) / (shares.sum(1, keepdims=True) + 1)
        prior = (shares.sum(1) + [0.8, 0.2]) / (counts.sum() + 1)
    return good


def features(texts: pa.Array, t: Traits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed byte pairs of all texts, where each text's begin, and the marks that each text's traits get."""
    data, at = text_bytes(texts)
    pairs = np.zeros(len(data), np.int64)
    pairs[1:] = _PAIRS[data[:-1].astype(np.int64) * 256 + data[1:]]
    shares = [2 * t.symbols, 2 * (1 - t.letters), t.word_bytes / 20, 4 * t.stops, 2 * t.repeats, t.fresh, t.bars]
    marks = np.stack([np.clip(s * _BUCKETS, 0, _BUCKETS - 1).astype(int) for s in shares], 1)
    return pairs, at, marks + _HASHED + _BUCKETS * np.arange(len(shares))


def vectors(texts: pa.Array, t: Traits) -> np.ndarray:
    """The features as a row for each text: scaled shares of its byte pairs, and its marks."""
    pairs, at, marks = features(texts, t)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, a, b in zip(out, at, at[1:], strict=False):
        row[:] = np.bincount(pairs[a:b], minlength=FEATURES) * (_SCALE / max(b - a, 1))
    out[np.arange(len(texts))[:, None], marks] = 1
    return out


@dataclass(frozen=True)
class Scorer:
    """Weights of the hashed features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good; 0 for texts without words."""
        t = traits(texts)
        pairs, at, marks = features(texts, t)
        raw = _SCALE * _sums(self.weights[pairs], at) / np.maximum(np.diff(at), 1) + self.weights[marks].sum(1) + self.bias
        return np.where(t.words > 0, 1 / (1 + np.exp(-np.clip(raw, -50, 50))), 0.0)


def train_scorer(x: np.ndarray, good: np.ndarray, steps: int = 150, rate: float = 0.05) -> Scorer:
    """Logistic regression on probable labels; both classes weigh the same."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    good = good.astype(np.float32)
    weight = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1)).astype(np.float32)
    w, first, second = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ ((1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) - good) * weight) + np.float32(1e-5) * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= np.float32(rate) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Scorer(w[:-1].astype(np.float32), float(w[-1]))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            cast = objections(traits(batch.column("text")))
            kinds, counts = np.unique(cast, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(k.tobytes() for k in kinds), pa.array(counts)], names=["votes", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            texts = batch.column("text")
            t = traits(texts)
            rows = [pa.array(a.tobytes() for a in part) for part in (objections(t), vectors(texts, t))]
            yield pa.RecordBatch.from_arrays(rows, names=["votes", "features"])


def fit_quality(documents: DataFrame) -> Scorer:
    """Fits the label model to the objections to all documents, and the scorer to a bounded number of them."""
    counted = documents.select("text").mapInArrow(_patterns, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    rows = counted.collect()  # at most 2 to the power of the number of labellers
    if not rows:
        return Scorer(np.zeros(FEATURES, np.float32), 0.0)
    patterns = np.array([np.frombuffer(r["votes"], bool) for r in rows])
    good = dict(zip((bytes(r["votes"]) for r in rows), label_model(patterns, np.array([r["n"] for r in rows])), strict=True))
    share = min(1.0, TRAINING_DOCUMENTS / sum(r["n"] for r in rows))
    dealt = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) < int(1.1 * share * (1 << 30)) + 1
    sample = documents.where(dealt).select("text").mapInArrow(_examples, "votes binary, features binary")
    taken = sample.limit(TRAINING_DOCUMENTS).collect()
    if not taken:
        return Scorer(np.zeros(FEATURES, np.float32), 0.0)
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in taken])
    return train_scorer(x, np.array([good[bytes(r["votes"])] for r in taken]))


def quality_scores(documents: DataFrame) -> DataFrame:
    """``doc_id``, the probability ``quality`` that the text is good, and ``kept``, whether it reaches the threshold.

    Null and empty texts are not kept. Repeated rows are judged alike, and an
    empty table gives an empty one.
    """
    scorer = fit_quality(documents)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                scores = pa.array(scorer.scores(batch.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "quality"])

    kind = documents.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("quality", T.DoubleType())])
    scored = documents.select("doc_id", "text").mapInArrow(compute, schema)
    return scored.withColumn("kept", F.col("quality") >= THRESHOLD)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    scorer = fit_quality(documents)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield batch.filter(pa.array(scorer.scores(batch.column("text")) >= THRESHOLD))

    return documents.mapInArrow(compute, documents.schema)
