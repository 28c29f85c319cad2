"""Phrases whose words stand together more often than apart, mined by partitioning.

The corpus is dealt into a few shards. Each shard is mined completely at its
share of the support: a phrase that is frequent in the whole corpus must be
frequent in at least one shard. The phrases found in any shard are then
counted exactly over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import written
from aerolens.llm.words import SLICE_BYTES, mix, spans_hash, text_slices

#: Every shard is spread over all tasks, so its number does not depend on the size of the corpus.
SHARDS = 4
#: Phrases are dealt to so many buckets per partition of the corpus, to be counted a bucket at a time.
BUCKETS_PER_PARTITION = 2
#: Bits of the filter that tells counting tasks which phrases were found: 16 MB, whatever the corpus.
FILTER_BITS = 27
#: Groups that rank their phrases apart before the leaders of a language are ranked together.
RANKING_GROUPS = 64

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_PIECE_END = re.compile(rb"[.,;:!?\n\v\f\r]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class Pieces(NamedTuple):
    """Words of several texts: their bytes and bounds, and the text and piece each stands in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    piece: np.ndarray


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of about half a megabyte; a longer text is cut between pieces, which no phrase crosses."""
    for part, texts in text_slices(batch, "text", SLICE_BYTES // 2):
        lo = 0
        while len(texts) == 1 and len(texts[0]) - lo > SLICE_BYTES:
            end = _PIECE_END.search(texts[0], lo + SLICE_BYTES)
            if not end:
                break
            yield part, [texts[0][lo : end.end()]]
            lo = end.end()
        yield part, [texts[0][lo:]] if lo else texts


def split_pieces(texts: list[bytes]) -> Pieces:
    """Lower-cased words of ``texts``; punctuation, line ends and the end of a text close a piece."""
    raw = b"\n".join(texts) + b"\n"
    kind = _KIND[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(np.diff((kind == 0).view(np.int8), prepend=0))
    start, end = edges[::2], edges[1::2]
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    return Pieces(np.frombuffer(raw.translate(_LOWER), np.uint8), start, end, doc, np.cumsum(kind == 2)[start])


def phrase_hashes(words: Pieces, seed: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each phrase length: the length, first words of all phrases, and their hashes.

    ``seed`` has one number per text; equal phrases of texts with different seeds differ.
    """
    word = spans_hash(words.data, words.start, words.end)
    total = seed[words.doc]
    for n in range(1, max_words + 1):
        count = max(len(word) - n + 1, 0)
        total = mix(total[:count] + word[n - 1 : n - 1 + count])
        inside = words.piece[:count] == words.piece[n - 1 : n - 1 + count]
        yield n, np.flatnonzero(inside), total[inside]


def phrase_texts(words: Pieces, first: np.ndarray, last: np.ndarray) -> pa.StringArray:
    """Texts of the phrases from word ``first`` to word ``last``, joined by single blanks."""
    in_word = _KIND[words.data] == 0
    keep = in_word.copy()
    keep[words.end] = True
    spaced = np.where(in_word, words.data, np.uint8(32))[keep]
    at = np.cumsum(keep) - 1
    start, end = at[words.start[first]], at[words.end[last]]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    place = np.arange(offsets[-1], dtype=np.int32) + np.repeat((start - offsets[:-1]).astype(np.int32), end - start)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spaced[place]))


def _seeds(part: pa.RecordBatch) -> np.ndarray:
    return part.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)


def _place(phrase_hash: np.ndarray) -> np.ndarray:
    """Bit of the filter that stands for a phrase: the upper ones of its lower 32 bits."""
    return (phrase_hash & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - FILTER_BITS)


def _dealer(max_words: int, buckets: int):
    """All phrases of every slice, packed by bucket.

    The upper half of a phrase's hash chooses the bucket. The lower half is
    kept, with the shard in its last two bits. Mining may thus mix phrases up,
    which only adds one that exact counting drops again.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _slices(batch):
                words = split_pieces(texts)
                shard = part.column("shard").to_numpy(zero_copy_only=False).astype(np.uint64)
                found = [
                    (h >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | h & np.uint64(0xFFFFFFFC) | shard[words.doc[at]]
                    for _, at, h in phrase_hashes(words, _seeds(part), max_words)
                ]
                found = np.sort(np.concatenate(found))
                bucket, first = np.unique(found >> np.uint64(32), return_index=True)
                offsets = np.append(first, len(found)).astype(np.int32) * np.int32(4)
                packed = pa.Array.from_buffers(pa.binary(), len(bucket), [None, pa.py_buffer(offsets), pa.py_buffer(found.astype(np.uint32))])
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), packed], ["bucket", "phrases"])

    return dealt


def _bucket_miner(support: int):
    """Filter bits of the phrases of one bucket that some shard holds often enough."""

    def mined(rows: pa.Table) -> pa.Table:
        phrase, count = np.unique(np.frombuffer(b"".join(rows["phrases"].to_pylist()), np.uint32), return_counts=True)
        # a phrase seen ``support`` times is seen support / SHARDS times in some shard
        return pa.table({"at": np.unique(_place(phrase[count * SHARDS >= support].astype(np.uint64))).astype(np.int64)})

    return mined


def _candidate_counter(bitmap, max_words: int):
    """Exact counts of the phrases that ``bitmap`` may hold; the empty phrase counts all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for part, texts in _slices(batch):
                words = split_pieces(texts)
                first, last = [], []
                for n, at, h in phrase_hashes(words, _seeds(part), max_words):
                    place = _place(h)
                    at = at[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
                    first.append(at)
                    last.append(at + n - 1)
                first, last = np.concatenate(first), np.concatenate(last)
                langs = part.column("lang").dictionary_encode()
                of_doc = langs.indices.to_numpy(zero_copy_only=False)
                phrases = pa.table({"lang": of_doc[words.doc[first]], "phrase": phrase_texts(words, first, last)})
                counts = phrases.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
                total = np.bincount(of_doc[words.doc], minlength=len(langs.dictionary))
                lang = np.concatenate([counts["lang"].to_numpy(), np.arange(len(total))])
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.dictionary.take(pa.array(lang)),
                        pa.concat_arrays([*counts["phrase"].chunks, pa.array([""] * len(total))]),
                        pa.array(np.concatenate([counts["count_all"].to_numpy(), total])),
                    ],
                    ["lang", "phrase", "count"],
                )

    return counted


def frequent_phrases(docs: DataFrame, support: int, max_words: int) -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``a``) of all phrases found ``support`` times or more in a language.

    ``docs`` has ``lang`` and ``text``. The empty phrase holds the number of all words of a language.
    Beyond about a hundred million frequent phrases the filter lets most others pass as well; then
    more rows are shuffled to be counted, with the same result.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        "lang", "text", F.xxhash64("lang").alias("seed"), F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("int").alias("shard")
    )
    buckets = BUCKETS_PER_PARTITION * keyed.rdd.getNumPartitions()
    dealt = keyed.select("text", "seed", "shard").mapInArrow(_dealer(max_words, buckets), "bucket long, phrases binary")
    local = dealt.groupBy("bucket").applyInArrow(_bucket_miner(support), "at long")
    cells = local.groupBy(F.shiftright("at", 15).cast("int").alias("cell")).agg(
        F.bitmap_construct_agg(F.col("at").bitwiseAND(32767)).alias("bits")
    )
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in cells.toLocalIterator():  # 4,096 rows of 4 KB at most
        bitmap[row.cell] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bitmap.reshape(-1))
    counts = keyed.select("lang", "text", "seed").mapInArrow(_candidate_counter(shared, max_words), "lang string, phrase string, count long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("a"))
    return written(counts.where((F.col("a") >= support) | (F.col("phrase") == "")), "frequent-phrases")


def _part(start, length):
    return F.array_join(F.slice("words", start, length), " ")


def weakest_cuts(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut at which each phrase holds together least.

    Products are exact decimals of up to 38 digits.
    """
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("_left"), _part(F.col("k") + 1, F.size("words")).alias("_right"))
    for side, count in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    a, l, r = (f"cast({c} as decimal(16, 0))" for c in "alr")
    cuts = cuts.withColumn("score", F.expr(f"({a} * {a} * 1000000) div ({l} * {r})"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 10, max_words: int = 3,
    covered: float = 0.5, top: int = 2000,
) -> DataFrame:
    """The ``top`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``max_words`` words of one piece (see :func:`split_pieces`)
    and occur ``support`` times or more (``a``). The score is ``a * a / (l * r)``
    in millionths, rounded down, where ``l`` and ``r`` count the two parts at the
    cut with the lowest score, the first one among equals. A phrase is left out
    if a longer one holds it in ``covered`` or more of its occurrences. ``n``
    counts all words of the language. Equal scores rank by ``a``, then by the
    phrase in byte order.

    A null language is ``und``, a null or empty text has no words, every
    repeated row counts, other columns are ignored, an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    frequent = frequent_phrases(docs, support, max_words)
    candidates = frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: _part(i, n)),
    ))
    longer = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_inside"))
    free = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("_inside").isNull() | (F.col("_inside") < F.col("a") * F.lit(covered))
    )
    scored = weakest_cuts(free, frequent)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    words = frequent.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return scored.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
