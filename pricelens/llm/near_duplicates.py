"""Near-duplicate documents by MinHash with tensored tables, confirmed on full shingle sets.

Each document has ``COLLECTIONS`` short MinHash keys. A table key joins two of
them, so 24 keys of 4 hashes give 276 tables of 8 hashes from 96 hashes, where
separate tables would take 2208. Two sets that share 80 % miss all tables with
a probability of about 1 in 18,000.

Documents that meet in a table form a cluster. All members are compared with
the cluster's most connected one; only those that are no match to it are then
compared with the others, in blocks, so that a large group of copies costs
about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.words import mix, shingle_hashes, slices, word_hashes
from pricelens.session import reliable_checkpoint

COLLECTIONS = 24
HASHES = 4
PERCENT = 80
#: Documents of a cluster that are compared with each other in one task at a time.
BLOCK = 256

_FACTORS = np.random.default_rng(7).integers(0, 2**63, COLLECTIONS * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in order of their hashes, and where each text's begin."""
    hashes, first = shingle_hashes(*word_hashes(texts), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:], strict=False)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set that isn't empty, a 128-bit hash of it and its short MinHash keys."""
    starts = first[:-1][np.diff(first) > 0]
    if not len(starts):
        return np.zeros((0, 2), np.int64), np.zeros((0, COLLECTIONS), np.int64)
    whole = [np.add.reduceat(mix(hashes + np.uint64(k)), starts) for k in (1, 2)]
    keys = np.zeros((len(starts), COLLECTIONS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        keys[:, i // HASHES] = mix(keys[:, i // HASHES] + np.minimum.reduceat(hashes * factor, starts))
    return np.stack(whole, 1).view(np.int64), keys.view(np.int64)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the size and hash of its set, and its MinHash keys (null for an empty set)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, first = shingle_sets(batch.column("text"), size)
                counts = np.diff(first)
                sets, keys = _signatures(hashes, first)
                at = pa.array(np.cumsum(counts > 0) - 1, mask=counts == 0)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), COLLECTIONS).cast(pa.list_(pa.int64()))
                columns = [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    *(pa.array(sets[:, k]).take(at) for k in (0, 1)),
                    rows.take(at),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    schema = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


def _full_sets(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and the hashes of its distinct shingles."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, first = shingle_sets(batch.column("text"), size)
                sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, shingles array<long>")


def candidate_keys(classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of each table entry that two documents or more share.

    Only short keys that others have too can be part of such an entry, so the
    rest are set aside before they are paired.
    """
    short = classes.select("doc_id", F.posexplode("keys").alias("collection", "short"))
    shared = short.groupBy("collection", "short").count().where("count > 1").drop("count")
    paired = (
        short.join(shared, ["collection", "short"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("collection", "short"))).alias("own"))  # one per collection at most
        .where(F.size("own") > 1)
    )
    pairs = F.expr(
        "flatten(transform(own, (x, i) -> transform(slice(own, i + 2, size(own)), y -> xxhash64(x, y))))"
    )
    entries = paired.select("doc_id", F.explode(pairs).alias("key"))
    return entries


def _similar(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= PERCENT * (a + b - common)


def _links_in_block(rest: pa.Table, members: pa.Table) -> pa.Table:
    """Links between two blocks of sets, reduced to one link of each node towards the node it hangs under."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    ids = [t.column(3).to_numpy() for t in (rest, members)]
    sets = [t.column(4).combine_chunks() for t in (rest, members)]
    sizes = [np.diff(s.offsets.to_numpy()) for s in sets]
    if not len(ids[0]) or not len(ids[1]):
        return schema.empty_table()
    values = sets[1].flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(ids[1])), sizes[1])[order]
    found = []
    for i, one in enumerate(sets[0]):
        wanted = one.values.to_numpy()
        low, high = np.searchsorted(values, wanted, "left"), np.searchsorted(values, wanted, "right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[at], minlength=len(ids[1]))
        hits = np.flatnonzero(100 * common >= PERCENT * (sizes[0][i] + sizes[1] - common))
        found.append(np.stack([np.full(len(hits), ids[0][i]), ids[1][hits]], 1))
    links = np.concatenate(found)
    nodes, places = np.unique(links, return_inverse=True)
    a, b = places.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return pa.table({"a": nodes, "b": nodes[root]}, schema=schema)


def confirmed_links(documents: DataFrame, entries: DataFrame, size: int) -> DataFrame:
    """Links between documents that meet in a table and share enough shingles, as far as components need them."""
    stars = entries.groupBy("key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("met")).where("met > 1")
    met = reliable_checkpoint(
        entries.join(stars, "key").groupBy(F.col("doc_id").alias("a"), "b").agg(F.count(F.lit(1)).alias("times"))
    )
    clusters = connected_components(met)
    degree = met.groupBy(F.col("a").alias("doc_id")).agg(F.sum("times").alias("degree"))
    members = clusters.select(F.col("node").alias("doc_id"), "component").join(degree, "doc_id")
    hubs = members.groupBy("component").agg(
        F.max(F.struct("degree", F.negative("doc_id").alias("minus"))).alias("top"), F.count(F.lit(1)).alias("held")
    )
    hubs = hubs.select("component", F.negative("top.minus").alias("hub"), "held")
    members = reliable_checkpoint(members.join(hubs, "component").select("doc_id", "component", "hub", "held"))

    sets = reliable_checkpoint(_full_sets(documents.join(members.select("doc_id"), "doc_id", "left_semi"), size))
    sets = sets.dropDuplicates(["doc_id"]).join(members, "doc_id")
    parts = F.ceil(F.col("held") / BLOCK).cast("int")
    dealt = sets.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    heads = sets.where("doc_id = hub").select(
        "component", F.col("shingles").alias("hub_shingles"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    )
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    near = _similar(common, F.size("shingles"), F.size("hub_shingles"))
    compared = reliable_checkpoint(
        dealt.join(heads, ["component", "part"]).select(
            "doc_id", "component", "hub", "held", "shingles", "part", near.alias("near")
        )
    )
    direct = compared.where("near").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))

    loose = compared.where("not near")
    counts = loose.groupBy("component").agg(F.count(F.lit(1)).alias("loose"))
    rest_parts = F.ceil(F.col("loose") / BLOCK).cast("int")
    rest = (
        loose.join(counts, "component")
        .withColumn("rest_part", F.pmod(F.xxhash64("doc_id"), rest_parts).cast("int"))
        .select("component", "rest_part", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "doc_id", "shingles")
    )
    others = compared.join(counts, "component").select(
        "component", F.explode(F.sequence(F.lit(0), rest_parts - 1)).alias("rest_part"), "part", "doc_id", "shingles"
    )
    block = ["component", "rest_part", "part"]
    others = others.toDF(*(f"{c}_" for c in others.columns))  # both sides come from one table
    further = rest.groupBy(*block).cogroup(others.groupBy(*(f"{c}_" for c in block))).applyInArrow(_links_in_block, "a long, b long")
    return direct.unionByName(further)


def near_duplicates(documents: DataFrame, size: int = 5) -> DataFrame:
    """Groups of documents that near-duplicate links join, directly or through others.

    A link takes 80 % of the distinct shingles of ``size`` words of both texts
    together. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id of the group) and ``kept``, true for that document. Texts without
    words are linked with nothing. Rows without a doc_id form no groups: they are
    kept, with a null component_id. Rows that repeat a doc_id share its group.
    """
    signed = reliable_checkpoint(signatures(documents, size))
    same = ["set_a", "set_b", "n_shingles"]
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc_id"))
    )
    first = reliable_checkpoint(classes)
    entries = reliable_checkpoint(candidate_keys(first))
    links = confirmed_links(documents.where("doc_id is not null"), entries, size)
    groups = connected_components(links)
    named = first.join(groups, first["doc_id"] == groups["node"], "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id")
    )
    joined = signed.drop("keys").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, size: int = 5) -> DataFrame:
    """One row of each near-duplicate group, with all columns; rows without a doc_id or without words stay.

    Of rows that repeat a doc_id, one stays.
    """
    groups = near_duplicates(documents, size)
    dropped = groups.where("not kept").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti").select(documents.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns))
