"""Packing tokenized documents into sequences of a fixed length with little padding.

Documents are cut into full windows and one remainder. How remainders combine
is decided on their histogram: short combinations of lengths that nearly fill a
window are listed, and non-negative least squares finds how often to use each
so that the histogram is used up. Rounding leaves some remainders over, which a
greedy pass combines. The plan has one line for each kind of sequence, so its
size depends on the window and not on the number of documents; Spark deals the
pieces to its slots.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.words import slices
from pricelens.session import reliable_checkpoint

WINDOW = 4096
END_OF_TEXT = 2
VOCABULARY = "word_bpe_49k.json"

#: Lengths above SHORT are rounded up to multiples of this many tokens when combinations are chosen.
UNIT = 32
#: Pieces of up to this many tokens are combined by their exact length, since rounding would waste much of it.
SHORT = 256
#: The most pieces in a combination that the least-squares problem considers.
DEPTH = 4
#: Words whose ids a worker keeps at hand.
KNOWN_WORDS = 1_200_000
#: The most pieces of one length class that one task numbers.
NUMBERED_AT_ONCE = 50_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A tokenizer file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordIds:
    """Token ids of texts, under a vocabulary that never joins tokens across white space.

    Ids are little-endian unsigned 32-bit integers. They are looked up word by
    word, so a frequent word goes through the tokenizer once.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.known: dict[str, bytes] = {"": b""}

    def ids(self, text: str) -> bytes:
        """The ids of one text."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known, new = {"": b""}, set(words)
            self._learn(new)
        return b"".join([self.known[w] for w in words])

    def _learn(self, words: set[str]) -> None:
        parts = {w: _core(w) for w in words}
        new = list({p for pair in parts.values() for p in pair}.difference(self.known))
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            data = np.array(found.ids, "<u4").tobytes()
            cuts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1)).tolist()
            self.known.update((w, data[4 * a : 4 * b]) for w, a, b in zip(new, cuts, cuts[1:], strict=False))
        self.known.update((w, self.known[core] + self.known[tail]) for w, (core, tail) in parts.items())


def _core(word: str) -> tuple[str, str]:
    """A word in small letters, and the full stops and commas at its end, which are tokens of their own."""
    if not word.isascii() or "<|" in word:
        return word, ""
    word = word.lower()
    core = word.rstrip(".,")
    return (core, word[len(core) :]) if core[-1:].isalnum() else (word, "")


@lru_cache(maxsize=1)
def _word_ids(vocabulary: bytes) -> WordIds:
    """One per worker process, which keeps its words from task to task."""
    return WordIds(vocabulary)


def cut_pieces(documents: DataFrame, vocabulary: bytes, keep_ids: bool = False) -> DataFrame:
    """Tokenizes texts and cuts them into pieces of at most one window.

    Each document ends with the id 2, so a null or empty text gives one piece of
    one token. With ``keep_ids``, a column ``ids`` holds the ids of each piece.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(vocabulary)
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    ids = known.ids(text or "") + END_OF_TEXT.to_bytes(4, "little")
                    for at in range(0, len(ids), 4 * WINDOW):
                        piece = ids[at : at + 4 * WINDOW]
                        row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                        rows.append((*row, np.frombuffer(piece, "<u4").tolist()) if keep_ids else row)
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
                kinds = [*[pa.int64()] * 5, *[pa.list_(pa.int32())] * keep_ids]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = PIECES + ", ids array<int>" * keep_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


def combinations_filling(size: int, depth: int) -> np.ndarray:
    """All ways to fill ``size`` units with at most ``depth`` lengths: a row each, with how often it takes 1, 2, ... units."""
    found: list[tuple[int, ...]] = []

    def extend(parts: tuple[int, ...], room: int) -> None:
        most = min(room, parts[-1] if parts else size)
        if len(parts) + 1 == depth:
            if 0 < room <= most:
                found.append((*parts, room))
            return
        if room == 0:
            found.append(parts)
            return
        for part in range(1, most + 1):
            extend((*parts, part), room - part)

    extend((), size)
    table = np.zeros((len(found), size))
    for i, parts in enumerate(found):
        np.add.at(table[i], np.array(parts) - 1, 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x of no negative values with the least ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(steps):
        slope = a.T @ (b - a @ x)
        slope[active] = 0
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * scale:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 1e-12 * scale)
            if not low.any():
                break
            share = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += share * (trial - x)
            active &= x > 1e-12 * scale
            x[~active] = 0
        x = trial
    return x


def plan_sequences(histogram: dict[int, int]) -> list[tuple[dict[int, int], int]]:
    """Kinds of sequences, each with how many pieces of each length class it takes, and how many there are.

    ``histogram`` counts the pieces of each length class. All pieces find a
    place. Least squares combines the pieces above SHORT, and rounding down what
    it proposes never uses a piece twice. The greedy pass then takes the longest
    piece that still fits, down to single tokens.
    """
    sizes = np.array([*range(1, SHORT + 1), *range(SHORT + UNIT, WINDOW + 1, UNIT)])
    left = np.array([histogram.get(int(size), 0) for size in sizes], np.int64)
    table = combinations_filling(WINDOW // UNIT, DEPTH)
    table = table[table[:, : SHORT // UNIT].sum(1) == 0][:, SHORT // UNIT :]
    table = table[(table @ (left[SHORT:] == 0)) == 0]
    plan: list[tuple[dict[int, int], int]] = []

    def take(uses: np.ndarray, times: int) -> None:
        plan.append(({int(sizes[k]): int(uses[k]) for k in np.flatnonzero(uses)}, times))
        left[:] -= uses * times

    if len(table):
        repeats = non_negative_least_squares(table.T, left[SHORT:].astype(float))
        for i in np.argsort(-repeats):
            uses = np.concatenate([np.zeros(SHORT, np.int64), table[i].astype(np.int64)])
            times = min(int(repeats[i] + 1e-6), int((left[uses > 0] // uses[uses > 0]).min()))
            if times > 0:
                take(uses, times)
    while left.any():
        uses, room = np.zeros(len(sizes), np.int64), WINDOW
        for k in np.flatnonzero(left)[::-1]:
            uses[k] = min(left[k], room // sizes[k])
            room -= sizes[k] * uses[k]
        take(uses, int((left[uses > 0] // uses[uses > 0]).min()))
    return plan


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Numbers the pieces of each length class from 0, in groups that one task can order."""
    groups = max(1, total // NUMBERED_AT_ONCE)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("class", "part").count().withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0)))
    )
    inside = Window.partitionBy("class", "part").orderBy("doc_id", "start", "ids_crc32")
    return (
        dealt.withColumn("inside", F.row_number().over(inside) - 1)
        .join(offsets.drop("count"), ["class", "part"])
        .withColumn("number", F.col("base") + F.col("inside"))
        .drop("part", "base", "inside")
    )


def length_class(length: Column) -> Column:
    """The length that a piece counts with: its own up to SHORT, else rounded up to whole units."""
    return F.when(length <= SHORT, length).otherwise(F.ceil(length / F.lit(UNIT)) * UNIT).cast("int")


def pack(documents: DataFrame, vocabulary: bytes, keep_ids: bool = False) -> DataFrame:
    """Packs the texts of a table with columns ``doc_id`` and ``text``; other columns are ignored.

    Returns each piece with its sequence and its offset there. Null and empty
    texts hold one token, repeated rows are packed as often as they occur, and
    an empty table gives an empty one. The sequence with the longest remainder
    stands alone if nothing else fits beside it.
    """
    pieces = reliable_checkpoint(cut_pieces(documents, vocabulary, keep_ids).withColumn("class", length_class(F.col("length"))))
    histogram = {r["class"]: r["count"] for r in pieces.groupBy("class").count().collect()}
    lines, given, sequence = [], Counter(), 0
    for uses, times in plan_sequences(histogram):
        for kind, each in uses.items():
            lines.append((kind, given[kind], given[kind] + each * times, each, sequence))
            given[kind] += each * times
        sequence += times
    plan = documents.sparkSession.createDataFrame(
        lines, "class int, low long, high long, each long, first_sequence long"
    )
    here = (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    placed = (
        _numbered(pieces, sum(histogram.values()))
        .join(F.broadcast(plan), "class")  # a line for each length class of each kind of sequence
        .where(here)
        .withColumn("sequence_id", F.col("first_sequence") + F.expr("(number - low) div each"))
    )
    order = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "number")
    offset = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    names = [n for n in pieces.columns if n != "class"]
    return placed.select(*names, "sequence_id", offset.alias("offset"))
