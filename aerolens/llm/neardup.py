"""Near-duplicate classes by ProbMinHash sketches, banding and exact verification.

A text is a weighted set of word shingles. Its sketch estimates the
probability Jaccard similarity of such sets; texts that share a band of their
sketches become candidates, and only a verified similarity links them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import maybe_among, written
from aerolens.llm.words import mix, split_words, text_slices, windows
from aerolens.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A shingle weighs 1, and nearly this much if the text repeats it often. No ratio of two weights is larger, so texts
#: whose sets have similarity 0.8 have a weighted similarity of 0.8 / 1.1 = 0.727 at least, however often they repeat shingles.
TOP_WEIGHT = 1.1
#: With 53 bands of 5 registers, a pair of weighted similarity 0.727 shares no band once in 150,000 times.
BANDS, BAND_ROWS = 53, 5
#: Texts compared with each other in one task step, and texts of a large group that all its parts share.
PART_TEXTS, PIVOTS = 512, 16


def shingles(texts: list[bytes], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index, hash and count, ordered by text.

    A text of fewer than ``n`` words, but not none, is one shingle.
    """
    words = split_words(texts)
    at, h = windows(words, n)
    short = np.flatnonzero((words.per_doc > 0) & (words.per_doc < n))
    doc = words.doc[at]
    if len(short):
        first = (np.cumsum(words.per_doc) - words.per_doc)[short]
        whole = [mix(np.add.reduce(mix(words.hash[a : a + k] + np.arange(1, k + 1, dtype=np.uint64)), keepdims=True)) for a, k in zip(first, words.per_doc[short])]
        doc, h = np.concatenate([doc, short]), np.concatenate([h, *whole])
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])])[: len(h)])
    return doc[new], h[new], np.diff(np.append(new, len(h)))


def sketch(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """ProbMinHash registers of many weighted sets at once.

    Each element is a Poisson process whose rate is its weight. Its arrivals
    fall into random registers, and a register keeps the element that arrived
    first. An element stops as soon as its next arrival is later than all
    registers of its set.
    """
    first = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    time, turn = np.zeros(len(doc)), 0
    while len(doc):
        turn += 1
        draw = mix(element + np.full(1, turn, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        cell = doc * registers + (draw % np.uint64(registers)).astype(np.int64)
        time = time - np.log(((mix(draw) >> np.uint64(11)) + np.uint64(1)) / 2.0**53) / weight
        np.minimum.at(first, cell, time)
        won = first[cell] == time
        winner[cell[won]] = element[won]
        alive = time < first.reshape(n_docs, registers).max(axis=1)[doc]
        doc, element, weight, time = doc[alive], element[alive], weight[alive], time[alive]
    return winner.reshape(n_docs, registers)


def band_keys(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, one hash for each band of its sketch; none for a text without words."""
    doc, h, count = shingles(texts)
    own, dense = np.unique(doc, return_inverse=True)
    rows = sketch(dense, h, TOP_WEIGHT - (TOP_WEIGHT - 1) / count, len(own), BANDS * BAND_ROWS).reshape(len(own), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(own), BANDS))
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, :, k])
    out = [np.zeros(0, np.int64)] * len(texts)
    for i, d in enumerate(own.tolist()):
        out[d] = keys[i].view(np.int64)
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            present = part.column("text").is_valid().to_pylist()
            digests = [hashlib.blake2b(t, digest_size=16).digest() if ok else None for t, ok in zip(texts, present)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(digests, pa.binary()), pa.array(band_keys(texts), pa.list_(pa.int64()))], ["id", "digest", "bands"]
            )


def similar_pairs(texts: list[bytes], labels: list[int]) -> list[tuple[int, int]]:
    """Index pairs of similar texts that connect all there are: a spanning forest, not every pair.

    Texts with equal ``labels`` count as connected from the start. Each text
    is compared with all earlier ones at once, by exact Jaccard similarity of
    their shingle sets.
    """
    doc, h, _ = shingles(texts)
    size = np.bincount(doc, minlength=len(texts))
    at = np.cumsum(size) - size
    _, ids = np.unique(h, return_inverse=True)
    seen = np.zeros(len(h) + 1, bool)
    running = np.zeros(len(h) + 1, np.int64)
    label = np.unique(labels, return_inverse=True)[1]
    pairs = []
    for i in range(1, len(texts)):
        own = ids[at[i] : at[i] + size[i]]
        seen[own] = True
        np.cumsum(seen[ids[: at[i]]], out=running[1 : at[i] + 1])
        seen[own] = False
        shared = running[at[:i] + size[:i]] - running[at[:i]]
        close = np.flatnonzero((shared > 0) & (shared >= SIMILARITY * (size[:i] + size[i] - shared) - 1e-9))
        for j in close.tolist():
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                pairs.append((i, j))
    return pairs


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each part; parts arrive one after the other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, part in groupby(rows, key=lambda r: r[0]):
        _, ids, labels, texts = zip(*{r[1]: r for r in part}.values())
        pairs = similar_pairs([t.encode() for t in texts], labels)
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())], ["src", "dst"]
        )


def _compare(parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links between the members of each part; ``parts`` has part (any columns), node and label."""
    parts = written(parts.select(F.xxhash64("part").alias("part"), "node", "label"), "neardup-parts")
    texts = maybe_among(texts, "node", parts, "node").where("maybe")
    keyed = parts.join(texts, "node")
    placed = keyed.select("part", "node", "label", "text").repartition("part").sortWithinPartitions("part")
    return written(placed.mapInArrow(_linked, "src long, dst long"), "neardup-links")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of near duplicates of every document: (``key``, ``class_id``).

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is everything connected by links, and
    is named by its smallest key. ``key`` is an integer column. Equal texts,
    empty ones included, share a class; a null text is a class of its own. A
    row with a null key has a null class. Extra columns are ignored.

    Groups of candidates larger than PART_TEXTS are split. All parts of such a
    group share some pivot texts, and whatever those leave outside the group's
    largest class is then compared with every part, so no link is lost.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = written(rows.mapInArrow(_sketched, "id long, digest binary, bands array<long>"), "neardup-sketches")
    first = sketched.where("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("node"))
    first = written(first, "neardup-texts")

    bands = sketched.join(first.select(F.col("node").alias("id"), "digest"), ["id", "digest"], "left_semi")
    bands = bands.select(F.col("id").alias("node"), F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    heads = written(heads, "neardup-bands")
    shared = maybe_among(bands, "band", heads, "band").where("maybe")
    stars = shared.join(heads, "band").where("node > head").select(F.col("node").alias("src"), F.col("head").alias("dst")).distinct()
    stars = written(stars, "neardup-candidates")
    grouped = _components(stars).withColumnRenamed("component", "group")
    sizes = grouped.groupBy("group").agg(F.ceil(F.count("*") / PART_TEXTS).cast("int").alias("parts"))
    members = written(grouped.join(sizes, "group").withColumn("chunk", F.pmod(F.xxhash64("node"), "parts").cast("int")), "neardup-groups")

    texts = rows.select(F.col("id").alias("node"), "text").where("node is not null")
    large = members.where("parts > 1")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    turn = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("node", F.lit(1))))
    pivots = large.withColumn("turn", turn).where(F.col("turn") <= PIVOTS).withColumn("chunk", everywhere)
    part = F.struct("group", "chunk").alias("part")
    links = _compare(members.select(part, "node", F.col("node").alias("label")).union(pivots.select(part, "node", "node")), texts)
    classes = _components(links)
    if large.limit(1).count():
        links = links.union(_compare(_left_over(large, classes), texts))
        classes = _components(links)

    node = sketched.join(first, "digest", "left").select("id", F.coalesce("node", "id").alias("node"))
    found = node.join(classes, "node", "left").select(F.col("id").alias(key), F.coalesce("component", "node").alias("class_id"))
    return found


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    return connected_components(nodes, links)


def _left_over(large: DataFrame, classes: DataFrame) -> DataFrame:
    """Parts that hold, between them, every pair of a large group with one text outside its largest class."""
    labelled = large.join(classes, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    labelled = written(labelled, "neardup-large")
    counts = labelled.groupBy("group", "label").count()
    main = counts.groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("n"))
    main = main.join(counts, "group").where("label = main").select("group", "main", F.ceil((F.col("n") - F.col("count")) / PART_TEXTS).cast("int").alias("blocks"))
    all_rows = labelled.join(main, "group").where("blocks > 0")
    outside = all_rows.where("label != main").withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), "blocks").cast("int"))
    outside = outside.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    inside = all_rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.struct("group", "chunk", "block").alias("part")
    return outside.select(part, "node", "label").union(inside.select(part, "node", "label"))
