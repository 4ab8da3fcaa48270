"""The trie of all conversation prefixes, with totals for each subtree.

Conversations that begin alike share work, such as cached attention states. The
trie shows how much. It is built by cutting all sequences at half their depth,
naming the prefixes that end at the cut, and treating the trie above the cut and
the forest below it in the same way. Every depth is cut exactly once on the way
down, the deepest bands being one node high, so all cuts are made side by side
in one pass. On the way up, bands of one height join in pairs: the total of the
forest under each cut prefix is grafted onto all of that prefix's nodes in the
band above. So a conversation of ``n`` turns takes about ``log2(n)`` steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint

#: Name of the empty prefix, and what stands above it.
ROOT, ABOVE = b"\0" * 16, b""

_NAMED = "conv_id long, names array<binary>, sizes array<long>"


def named_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the names of all its prefixes, each made from the shorter prefix and the next turn.

    ``names`` starts with what stands above the empty prefix, ``sizes`` holds
    the bytes of each prefix's last text. Only digests of the turns are
    gathered, not their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    one = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    listed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    ordered = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    ordered = ordered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for digests in batch.column("digests").to_pylist():
                name, whole = ROOT, [ABOVE, ROOT]
                for digest in digests:
                    name = hashlib.blake2b(name + digest, digest_size=16).digest()
                    whole.append(name)
                names.append(whole)
            columns = [batch.column("conv_id"), pa.array(names, pa.list_(pa.binary())), batch.column("sizes")]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "names", "sizes"])

    return ordered.mapInArrow(run, _NAMED)


def trie_nodes(named: DataFrame) -> DataFrame:
    """A row per prefix: ``name``, ``parent``, ``level`` from 1, members, and ``path``.

    ``path`` lists the names of the band above the cut below this prefix, from
    the one above the band down to the prefix itself.
    """
    placed = named.withColumn("level", F.explode(F.sequence(F.lit(1), F.size("names") - 1)))
    height = F.col("level").bitwiseAND(-F.col("level"))
    return (
        placed.select(
            F.get("names", F.col("level")).alias("name"),
            F.get("names", F.col("level") - 1).alias("parent"),
            "level",
            F.coalesce(F.get("sizes", F.col("level") - 2), F.lit(0)).alias("size"),
            F.slice("names", F.col("level") - height + 1, height + 1).alias("path"),
            "conv_id",
            (F.col("level") == F.size("names") - 1).alias("ends"),
        )
        .groupBy("name", "parent", "level", "size", "path")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.every("ends").alias("is_leaf"))
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of each node, by grafting the totals of lower bands upward."""
    parts = nodes.select(
        "name",
        "parent",
        "level",
        F.lit(1).alias("nodes"),
        F.lit(0).cast("long").alias("n_children"),
        F.col("is_leaf").cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    totals = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    deepest, height = nodes.agg(F.max("level")).first()[0] or 0, 1
    while height < deepest:
        # What lies under each prefix that was cut from a lower band of this height: its topmost nodes hold all of it.
        topmost = parts.where((F.col("level") - 1) % (2 * height) == height)
        below = topmost.groupBy(F.col("parent").alias("name")).agg(F.sum("nodes").alias("n_children"), *totals)
        paths = below.join(nodes.select("name", "level", "path"), "name")
        place = F.col("place")
        grafts = paths.withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(height)))).select(
            F.get("path", place).alias("name"),
            F.get("path", place - 1).alias("parent"),
            (F.col("level") - height + place).alias("level"),
            F.lit(0).alias("nodes"),
            F.when(place == height, F.col("n_children")).otherwise(0).alias("n_children"),
            "n_leaves",
            "saved_tokens",
        )
        summed = grafts.groupBy("name", "parent", "level", "nodes").agg(F.sum("n_children").alias("n_children"), *totals)
        parts = parts.unionByName(reliable_checkpoint(summed))
        height *= 2
    return parts.groupBy("name").agg(F.sum("n_children").alias("n_children"), *totals)


def ends_digests(named: DataFrame) -> DataFrame:
    """Per full sequence, by ``name``, the SHA-256 of the ids of its conversations, ascending and joined by commas.

    The ids pass by in order, so any number of conversations may be alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for at, conv_id in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if at == name:
                    digest.update(b",%d" % conv_id)
                    continue
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = at, hashlib.sha256(b"%d" % conv_id)
            yield _hashed(done)
        if digest:
            yield _hashed([(name, digest.hexdigest())])

    ends = named.select(F.element_at("names", -1).alias("name"), "conv_id").repartition("name")
    return ends.sortWithinPartitions("name", "conv_id").mapInArrow(run, "name binary, ends_sha256 string")


def _hashed(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([name for name, _ in done], pa.binary()), pa.array([digest for _, digest in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["name", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered
    by ``turn``, null first; those with one number in an order fixed by their
    content. A null role or text counts as empty, and repeated rows are turns of
    their own. ``conversations`` may add ids of conversations without turns.
    Rows without a conv_id are left out; without any conversation there is no
    row.

    Returns ``conv_id`` (the smallest member, which with ``depth`` names the
    node), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (over the subtree, the bytes of last texts
    that all members but one repeat) and ``ends_sha256`` (of the ids of members
    that end here).
    """
    turns = turns.where("conv_id is not null")
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    named = reliable_checkpoint(named_prefixes(turns, conversations))
    nodes = reliable_checkpoint(trie_nodes(named))
    parents = nodes.where("not is_leaf").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = hashlib.sha256(b"").hexdigest()
    return (
        nodes.drop("path")
        .join(subtree_totals(nodes), "name")
        .join(ends_digests(named), "name", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            (F.col("level") - 1).cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )
