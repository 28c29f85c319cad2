"""Benchmark decontamination with suffix arrays over training shards.

The benchmark is the query set. Every slice of training text is a shard: its
word suffixes are sorted, each benchmark suffix is binary-searched in them,
and the documents and places of all verbatim matches come out, without a
shuffle of the training data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolens.llm.words import split_words, text_slices

BLOCK_BYTES = 16 << 20
COLUMNS = "n_words long, hits array<struct<start: long, end: long>>, items array<string>"


class Suffixes(NamedTuple):
    """Distinct benchmark suffixes of one length, cut to that length, and the items that own them."""

    length: int
    keys: np.ndarray
    owner_from: np.ndarray
    owners: np.ndarray


class Block(NamedTuple):
    """A bounded part of the benchmark: its vocabulary, suffixes and item ids."""

    vocabulary: np.ndarray
    suffixes: list[Suffixes]
    item_ids: np.ndarray


def _keys(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word ids from each position, as byte strings that sort like the word sequences."""
    rows = ids[at[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


def build_block(items: list[tuple[str | None, bytes]], window: int) -> Block:
    words = split_words([t for _, t in items])
    vocabulary = np.unique(words.hash)
    ids = np.searchsorted(vocabulary, words.hash) + 1
    ends = np.cumsum(words.per_doc)
    length = np.minimum(words.per_doc, window)[words.doc]
    at = np.flatnonzero(np.arange(len(ids)) + length <= ends[words.doc])
    suffixes = []
    for n in np.unique(length[at]):
        own = at[length[at] == n]
        keys, which = np.unique(_keys(ids, own, n), return_inverse=True)
        pairs = np.unique(np.stack([which, words.doc[own]], 1), axis=0)
        suffixes.append(Suffixes(int(n), keys, np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1)), pairs[:, 1]))
    return Block(vocabulary, suffixes, np.array([i for i, _ in items], object))


def _blocks(rows: Iterable, window: int) -> Iterator[Block]:
    items, held = [], 0
    for item_id, text in rows:
        items.append((item_id, (text or "").encode()))
        held += len(items[-1][1])
        if held >= BLOCK_BYTES:
            yield build_block(items, window)
            items, held = [], 0
    yield build_block(items, window)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges, one range after the other."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def search_shard(texts: list[bytes], block: Block, known: list[list[dict]]) -> tuple[np.ndarray, list, list]:
    """Word counts, hit spans (with those already ``known``) and matching items of each text."""
    words = split_words(texts)
    base = np.cumsum(words.per_doc) - words.per_doc
    place = np.searchsorted(block.vocabulary, words.hash)
    found = block.vocabulary[np.minimum(place, len(block.vocabulary) - 1)] == words.hash if len(block.vocabulary) else np.zeros(len(place), bool)
    ids = np.where(found, place + 1, 0)
    unknown = np.concatenate([[0], np.cumsum(~found)])
    cover = np.zeros(len(ids) + 1, np.int64)
    for d, spans in enumerate(known):
        for span in spans:
            cover[base[d] + span["start"]] += 1
            cover[base[d] + span["end"]] -= 1
    owned = []
    for s in block.suffixes:
        # only a suffix that starts with enough benchmark words, all in one text, can match
        last = len(ids) - s.length + 1
        start = np.flatnonzero((unknown[s.length :] == unknown[:last]) & (words.doc[s.length - 1 :] == words.doc[:last])) if last > 0 else np.zeros(0, int)
        keys = _keys(ids, start, s.length)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = start[order], keys[order]
        lo, hi = np.searchsorted(keys, s.keys, "left"), np.searchsorted(keys, s.keys, "right")
        at, key = suffix_array[_ranges(lo, hi)], np.repeat(np.arange(len(s.keys)), hi - lo)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + s.length, -1)
        pairs = np.unique(np.stack([words.doc[at], key], 1), axis=0)
        first, end = s.owner_from[pairs[:, 1]], s.owner_from[pairs[:, 1] + 1]
        owned.append(np.stack([np.repeat(pairs[:, 0], end - first), s.owners[_ranges(first, end)]], 1))
    hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    edge = np.zeros(len(ids) + 1, bool)
    edge[base[words.per_doc > 0]] = True  # a span ends with its text
    starts = np.flatnonzero(hit[1:] & (~hit[:-1] | edge))
    ends = np.flatnonzero(hit[:-1] & (~hit[1:] | edge))
    spans: list[list[dict]] = [[] for _ in texts]
    for a, b in zip(starts.tolist(), ends.tolist()):
        d = words.doc[a]
        spans[d].append({"start": a - int(base[d]), "end": b - int(base[d])})
    items: list[list[str]] = [[] for _ in texts]
    for d, i in np.unique(np.concatenate(owned), axis=0).tolist() if owned else []:
        items[d].append(block.item_ids[i])
    return words.per_doc, spans, items


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Mark the words of every document that stand in a benchmark passage.

    A passage is any ``window`` consecutive words of a benchmark item, or the
    whole item if it is shorter; items without words match nothing. Adds
    ``n_words``, ``hits`` (maximal runs of words inside matches, as word
    positions; the longest is the longest copied stretch) and ``items`` (ids,
    as strings, of the items matched; an item without an id hits but is not
    listed). Existing columns of these names are replaced. Null and empty
    texts have no words; repeated rows and repeated items are each handled as
    they stand. The benchmark is read in blocks of BLOCK_BYTES, each searched
    in all documents, so its size is not limited.
    """
    out = docs.drop("n_words", "hits", "items").selectExpr(
        "*", "0L as n_words", "cast(array() as array<struct<start: long, end: long>>) as hits", "cast(array() as array<string>) as items"
    )
    schema = StructType([f for f in out.schema.fields])
    for f in schema.fields[-3:]:
        f.nullable = True
    for block in _blocks(benchmark.select(F.col(item_id).cast("string"), item_text).toLocalIterator(), window):
        out = out.mapInArrow(_search(block, text), schema)
    return out.withColumn("items", F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))))


def _search(block: Block, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                n_words, hits, items = search_shard(texts, block, part.column("hits").to_pylist())
                items = [a + b for a, b in zip(part.column("items").to_pylist(), items)]
                new = {"n_words": n_words, "hits": hits, "items": items}
                columns = [pa.array(new[f.name], f.type) if f.name in new else part.column(i) for i, f in enumerate(part.schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return run


def hit_words(hits):
    """Number of words inside the runs of column ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
