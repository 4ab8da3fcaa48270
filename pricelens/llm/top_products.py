"""Exact search for the vectors with the highest inner product, through distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, and the
vectors of each pivot are cut into rings of neighbouring distances. A query
first looks into the ring that it lies in. The scores found there limit, by the
triangle inequality, how far from a pivot anything better can lie, so only
rings within those limits are searched. If vectors have no clusters, the limits
exclude little and the search goes through all rings; it stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.vectors import common_length, exact_products, whole_vectors
from pricelens.session import reliable_checkpoint

SCALE = 1024
PIVOTS = 64

#: Vectors of a ring, and queries that search a ring together. Both bound the memory of a task.
RING = 4096
BATCH = 1024

_RINGS = "ring long, pivot int, low double, high double, reach double, n_queries long, ids binary, vectors binary, query_ids binary, queries binary"
_BATCHES = "batch long, query_ids binary, queries binary, floor binary, near array<double>, far array<double>"
_FOUND = "query_id long, vec_id long, score long"


def _packed(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers).tobytes()


def _matrix(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(-1, size).astype(np.int64)


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all vectors to all pivots; only the last step, the root, is rounded."""
    squares = (vectors * vectors).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * exact_products(vectors, pivots)
    return np.sqrt(squares)


#: The score of a query with itself and of what isn't there.
NO_SCORE = np.iinfo(np.int64).min


def scores_of_others(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner products of all queries and vectors, without those of a query with its own id."""
    scores = exact_products(queries, vectors)
    scores[query_ids[:, None] == ids] = NO_SCORE
    return scores


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row; rows with fewer have none."""
    left_out = scores.shape[1] - k
    return np.partition(scores, left_out, axis=1)[:, left_out] if left_out >= 0 else np.full(len(scores), NO_SCORE)


def best(scores: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores from ``floor`` on, ties to smaller ids."""
    floor = np.maximum(np.maximum(floor, NO_SCORE + 1), kth_highest(scores, k))
    rows, columns = np.nonzero(scores >= floor[:, None])
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def ring_table(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors as sorted rings: a row per ring with its vectors and the queries that lie in it.

    ``rows`` has ``id``, ``whole`` (the packed vector) and ``is_query``. A
    pivot's vectors are dealt to tasks by ranges of distance, so a pivot may
    hold any number of them.
    """
    size = pivots.shape[1]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(_matrix(b"".join(batch.column("whole").to_pylist()), size), pivots)
            nearest = far.argmin(1)
            columns = [pa.array(nearest, pa.int32()), pa.array(far[np.arange(len(far)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "pivot", "radius"])

    def ring(number: int, pivot: int, members: list[pa.RecordBatch]) -> tuple:
        table = pa.Table.from_batches(members)
        asks = table.column("is_query").to_numpy()
        ids, radius = table.column("id").to_numpy(), table.column("radius").to_numpy()
        whole = np.frombuffer(b"".join(table.column("whole").to_pylist()), np.int32).reshape(-1, size)
        reach = np.sqrt((whole[~asks].astype(np.float64) ** 2).sum(1).max(initial=0))
        name = (TaskContext.get().partitionId() << 32) + number
        bounds = (radius[0], radius[-1], reach, int(asks.sum()))
        return (name, pivot, *bounds, _packed(ids[~asks]), _packed(whole[~asks]), _packed(ids[asks]), _packed(whole[asks]))

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, pivot = 0, [], None
        for batch in batches:
            at = batch.column("pivot").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(at)]
            for start, stop in zip(cuts, cuts[1:]):
                while start < stop:
                    taken = sum(b.num_rows for b in held)
                    if held and (at[start] != pivot or taken == RING):
                        yield _batch(_RINGS, [ring(number, pivot, held)])
                        number, held, taken = number + 1, [], 0
                    pivot = int(at[start])
                    part = batch.slice(start, min(stop - start, RING - taken))
                    held.append(part)
                    start += part.num_rows
        if held:
            yield _batch(_RINGS, [ring(number, pivot, held)])

    placed = rows.mapInArrow(keyed, "id long, whole binary, is_query boolean, pivot int, radius double")
    by = ["pivot", "radius", "id"]
    return placed.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(rings, _RINGS)


def query_batches(rings: DataFrame, pivots: np.ndarray, reach: np.ndarray, k: int) -> DataFrame:
    """The queries in batches, with the score that a result has to reach and the distances from each pivot to search."""
    size = pivots.shape[1]

    def limits(number: int, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> tuple:
        # A vector at distance r from a pivot is at least |r - far| away from the query, and
        # twice a score is the sum of both squared lengths less the squared distance.
        far = distances(queries, pivots)
        room = (queries * queries).sum(1)[:, None] + reach**2 - 2.0 * floor[:, None]
        width = np.where(room >= 0, np.sqrt(np.maximum(room, 0)), -np.inf) * (1 + 1e-9) + 1e-3
        name = (TaskContext.get().partitionId() << 32) + number
        near, upto = (far - width).min(0), (far + width).max(0)
        return name, _packed(ids), _packed(queries.astype(np.int32)), _packed(floor), near.tolist(), upto.tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = 0, []
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = np.frombuffer(row["ids"], np.int64), _matrix(row["vectors"], size)
                query_ids, queries = np.frombuffer(row["query_ids"], np.int64), _matrix(row["queries"], size)
                for at in range(0, len(query_ids), BATCH):
                    own, asked = query_ids[at : at + BATCH], queries[at : at + BATCH]
                    floor = kth_highest(scores_of_others(asked, own, vectors, ids), k)
                    if held and sum(len(h[0]) for h in held) + len(own) > BATCH:
                        yield _batch(_BATCHES, [limits(number, *map(np.concatenate, zip(*held, strict=True)))])
                        number, held = number + 1, []
                    held.append((own, asked, floor))
        if held:
            yield _batch(_BATCHES, [limits(number, *map(np.concatenate, zip(*held, strict=True)))])

    return rings.select("ids", "vectors", "query_ids", "queries").mapInArrow(run, _BATCHES)


def top_products(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = SCALE) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product, ties to smaller ids.

    Vectors are multiplied by ``scale`` and rounded down; scores are exact.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Rows with a
    null id, an unusable vector (see ``whole_vectors``) or one that hasn't the
    most common length take no part. Repeated rows count once, and rows with the
    query's id are its own. An empty table gives an empty one.
    """
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    size = common_length(rows, "vector")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_vectors(batch.column("vector"), scale, size)
            batch = batch.take(pa.array(kept))
            packed = pa.array([row.tobytes() for row in whole.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed, batch.column("is_query")], names=["id", "whole", "is_query"])

    whole = rows.mapInArrow(pack, "id long, whole binary, is_query boolean")
    sample = whole.orderBy(F.xxhash64("id"), "whole").limit(PIVOTS).collect()
    if not sample:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(np.stack([np.frombuffer(r.whole, np.int32) for r in sample]), axis=0).astype(np.int64)

    # Of equal vectors only the k + 1 smallest ids can be among a query's k best others.
    smallest = Window.partitionBy("whole").orderBy("id")
    candidates = whole.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= k + 1)
    candidates = candidates.select("id", "whole", F.lit(False).alias("is_query")).dropDuplicates(["whole", "id"])
    queries = whole.where("is_query").dropDuplicates(["whole", "id"])
    rings = reliable_checkpoint(ring_table(candidates.unionByName(queries), pivots))

    held = rings.groupBy("pivot").agg(F.max("reach"), F.sum("n_queries"))
    reach, n_queries = np.zeros(len(pivots)), 0
    for pivot, longest, n in held.collect():
        reach[pivot] = longest
        n_queries += n
    tasks = 1 + n_queries // BATCH
    batches = reliable_checkpoint(query_batches(rings.where("n_queries > 0").coalesce(tasks), pivots, reach, k))

    spans = batches.select("batch", F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "span"))
    overlap = (F.col("low") <= F.col("span.far")) & (F.col("high") >= F.col("span.near"))
    pairs = spans.join(rings.select("ring", "pivot", "low", "high"), "pivot").where(overlap).select("batch", "ring")

    def search(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in found:
            for row in part.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                scores = scores_of_others(_matrix(row["queries"], size), query_ids, _matrix(row["vectors"], size), ids)
                at, column = best(scores, ids, np.frombuffer(row["floor"], np.int64), k)
                columns = [query_ids[at], ids[column], scores[at, column]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    together = (
        pairs.join(batches.select("batch", "query_ids", "queries", "floor"), "batch")
        .join(rings.select("ring", "ids", "vectors"), "ring")
        .select("query_ids", "queries", "floor", "ids", "vectors")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return together.mapInArrow(search, _FOUND).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
