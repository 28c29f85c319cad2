"""Which conversations begin alike: a trie of their turns, built by halving the depth.

Sequences are cut at half depth. The part above a cut gets one name, made from
the names of its own halves, and that name is the root of the part below it.
All parts of one length, upper and lower, are named in one step, so a trie of
depth n takes about log2(n) steps. Totals then climb back the same way: those
of each lower part are grafted onto the nodes above its cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import written

#: Ids of one end node that are joined to one piece of text before pieces meet.
DIGEST_PIECE = 100_000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, place ``at`` from 0, ``name`` (digest of role and text) and code points of every turn.

    Turns are in order of ``turn``, null first; equal numbers are ordered by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", (F.row_number().over(order) - 1).alias("at"),
        F.md5(F.concat(F.char_length("role").cast("string"), F.lit(" "), "role", "text")).alias("name"),
        F.char_length("text").cast("long").alias("chars"),
    )


def name_prefixes(turns: DataFrame, conversations: DataFrame, steps: int) -> DataFrame:
    """One row per conversation and prefix: ``conv_id``, ``depth`` and the ``node`` it leads to.

    ``steps`` halvings must reach from the longest conversation to single
    turns. Equal prefixes get equal names, the empty prefix the empty name.
    """
    halves = [turns.select("conv_id", "at", "name")]
    for _ in range(1, steps):
        pair = F.transform(F.sort_array(F.collect_list(F.struct("at", "name"))), lambda t: t["name"])  # two names at most
        whole = halves[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(pair.alias("pair"))
        halves.append(written(whole.where(F.size("pair") == 2).select("conv_id", "at", F.md5(F.array_join("pair", "")).alias("name")), "trie-halves"))
    parts = conversations.select("conv_id", F.lit(0).alias("part"), F.lit("").alias("node"))
    for upper in reversed(halves):
        cut = parts.select("conv_id", (F.col("part") * 2).alias("at"), "node").join(upper, ["conv_id", "at"], "left")
        below = F.when(F.col("name").isNotNull(), F.struct((F.col("at") + 1).alias("part"), F.md5(F.concat("node", "name")).alias("node")))
        both = F.array_compact(F.array(F.struct(F.col("at").alias("part"), "node"), below))
        parts = cut.select("conv_id", F.inline(both))
    return parts.select("conv_id", F.col("part").alias("depth"), "node")


def climb(nodes: DataFrame, paths: DataFrame, steps: int, totals: list[str]) -> DataFrame:
    """Sum the columns ``totals`` over the subtree of every node.

    After step k a node's totals cover the nodes below it within its own
    stretch of 2 ** k depths. The next step grafts the totals of each lower
    stretch onto all nodes of the stretch above it on the same path.
    """
    sums = nodes.select("node", "conv_id", "depth", *totals)
    for k in range(steps):
        length = 1 << k
        roots = sums.where(F.col("depth") % (2 * length) == length)
        above = roots.select("conv_id", F.explode(F.sequence(F.col("depth") - length, F.col("depth") - 1)).alias("depth"), *totals)
        grafts = above.join(paths, ["conv_id", "depth"]).groupBy("node").agg(*[F.sum(c).alias(f"_{c}") for c in totals])
        grown = [(F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in totals]
        sums = written(sums.join(grafts, "node", "left").select("node", "conv_id", "depth", *grown), "trie-totals")
    return sums.select("node", *totals)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted ids of each node to comma-separated pieces of bounded length."""
    for batch in batches:
        ids = pa.table({"node": batch.column("node"), "id": batch.column("conv_id")})
        for lo in range(0, len(ids), DIGEST_PIECE):
            part = ids.slice(lo, DIGEST_PIECE).group_by("node", use_threads=False).aggregate([("id", "list"), ("id", "min")])
            texts = [",".join(map(str, p)) for p in part["id_list"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["node"].combine_chunks(), part["id_min"].combine_chunks(), pa.array(texts, pa.string())], ["node", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the pieces of each node one after the other; they arrive in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if n == node:
                digest.update(b",")
            else:
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node.

    A node where very many conversations end is first sorted and joined in
    several tasks; the last one only reads the joined pieces in order.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined, "node string, first long, ids string")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "first")
    return pieces.mapInArrow(_hashed, "node string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    ``conversations`` lists further ids, which may have no turns. A node is
    named by ``conv_id``, the smallest id that begins with it, and ``depth``.
    It has its parent's ``conv_id`` (null for the root), its conversations
    ``n_convs``, its children ``n_children``, the childless nodes of its
    subtree ``n_leaves``, what storing shared turns once saves in its subtree
    ``saved_tokens`` (code points), and the digest ``ends_sha256`` of the ids
    that end with it.

    Null roles and texts count as empty, null ids are left out, repeated rows
    are turns of their own, other columns are ignored, empty tables give no rows.
    """
    turns = turns.where("conv_id is not null")
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    listed = written(listed.where("conv_id is not null").distinct(), "trie-conversations")
    steps_in = written(numbered_turns(turns), "trie-turns")
    longest = steps_in.agg(F.max("at")).first()[0]
    steps = 1 if longest is None else (longest + 1).bit_length()
    paths = written(name_prefixes(steps_in, listed, steps), "trie-paths")

    nodes = paths.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    last = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent")).join(
        steps_in.select("conv_id", (F.col("at") + 1).alias("depth"), "chars"), ["conv_id", "depth"]
    )
    nodes = written(nodes.join(last, ["conv_id", "depth"], "left"), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))).alias("saved_tokens"),
    )
    own = written(own, "trie-own")
    totals = climb(own, paths, steps, ["n_leaves", "saved_tokens"])
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        own.drop("n_leaves", "saved_tokens").join(totals, "node").join(parents, "parent", "left").join(end_digests(ends), "node", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
