"""Language identification with unigram models over all segmentations of a text.

Every language has its own probabilities for the pieces of one fixed public
vocabulary. A forward pass sums the probability of a word over all ways to cut
it into pieces, so the score does not hang on one tokenizer's choice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from aerolens.llm.tables import maybe_among, written
from aerolens.llm.words import PURE_WORDS, mix, split_words, text_slices

UNKNOWN = "und"
#: A forward pass is scaled back to 1 after this many bytes, so that long words don't fall below the smallest number.
RESCALE_BYTES = 8
_BASE = np.uint64(0x100000001B3)
_FRONT, _INSIDE = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC3A5C85C97CB3127)


class Pieces(NamedTuple):
    """Sorted piece hashes, a bitmap over their low bits that rules most other strings out, and the longest piece's bytes."""

    hashes: np.ndarray
    maybe: np.ndarray
    longest: int


def load_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece vocabulary file, in lower case, and all single bytes.

    ``path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    hashes = {_piece_hash(seed, bytes([b])) for b in range(256) for seed in (_FRONT, _INSIDE)}
    longest = 1
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).lower()
        text = piece.lstrip("▁").encode()
        if text.translate(PURE_WORDS) == text and text and not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            longest = max(longest, len(text))
            hashes.add(_piece_hash(_FRONT if piece[0] == "▁" else _INSIDE, text))
    found = np.array(sorted(hashes), np.uint64)
    maybe = np.zeros(1 << 20, bool)
    maybe[found & np.uint64(0xFFFFF)] = True
    return Pieces(found, maybe, longest)


def _piece_hash(seed: np.uint64, text: bytes) -> int:
    h = np.full(1, seed)
    for b in text:
        h = h * _BASE + np.uint64(b + 1)
    return int(mix(h)[0])


class Lattice(NamedTuple):
    """Distinct words of some texts and every piece that fits in them.

    Words are cut where no piece reaches across, which changes no sum. Each
    part has a place for every boundary between its bytes. Pieces lead from
    one place to another, ordered by the distance from their part's start;
    ``steps`` holds where each distance begins.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    last: np.ndarray
    part_word: np.ndarray
    doc: np.ndarray
    word: np.ndarray


def segmentations(texts: list[bytes], pieces: Pieces) -> Lattice:
    words = split_words(texts, PURE_WORDS)
    _, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
    size = words.end[first] - words.start[first]
    begin = np.cumsum(size) - size
    at = np.arange(size.sum())
    left = np.repeat(begin + size, size) - at
    chars = words.data[np.repeat(words.start[first] - begin, size) + at].astype(np.uint64) + np.uint64(1)
    h = np.full(len(at), _INSIDE)
    h[begin] = _FRONT
    starts, lengths, found = [at[:0]], [at[:0]], [at[:0]]
    for n in range(1, pieces.longest + 1):
        fits = left[at] >= n
        at = at[fits]
        h = h[fits] * _BASE + chars[at + n - 1]
        key = mix(h)
        row = np.flatnonzero(pieces.maybe[key & np.uint64(0xFFFFF)])
        piece = np.minimum(np.searchsorted(pieces.hashes, key[row]), len(pieces.hashes) - 1)
        true = pieces.hashes[piece] == key[row]
        starts.append(at[row[true]])
        lengths.append(np.full(true.sum(), n))
        found.append(piece[true])
    start, length, piece = np.concatenate(starts), np.concatenate(lengths), np.concatenate(found)
    across = np.cumsum(np.bincount(start + 1, minlength=len(chars) + 1) - np.bincount(start + length, minlength=len(chars) + 1))
    whole = across[: len(chars)] == 0
    part, opening = np.cumsum(whole) - 1, np.flatnonzero(whole)
    distance = start - opening[part[start]]
    order = np.argsort(distance, kind="stable")
    place = (start + part[start])[order]
    number = np.arange(len(opening))
    return Lattice(
        place, place + length[order], piece[order], np.append(0, np.cumsum(np.bincount(distance))),
        opening + number, np.append(opening[1:], len(chars))[: len(opening)] + number, np.searchsorted(begin, opening, "right") - 1, words.doc, word,
    )


def forward(lattice: Lattice, p: np.ndarray, longest: int) -> np.ndarray:
    """Log probability of the bytes before each place of its part, under each language: (places, languages)."""
    a = np.zeros((len(lattice.first) and lattice.last[-1] + 1, p.shape[1]))
    scale = np.zeros_like(a)
    a[lattice.first] = 1
    first, last = lattice.first, lattice.last
    for s, (lo, hi) in enumerate(pairwise(lattice.steps.tolist())):
        if s and s % RESCALE_BYTES == 0:
            open_ = last - first > s
            first, last = first[open_], last[open_]
            near = first[:, None] + s + np.arange(longest)
            row, _ = np.nonzero(near <= last[:, None])
            near, by = near[near <= last[:, None]], a[first + s]
            a[near] /= by[row]
            scale[near] += np.log(by)[row]
        a[lattice.end[lo:hi]] += a[lattice.start[lo:hi]] * p[lattice.piece[lo:hi]]
    return np.log(a) + scale


def word_scores(lattice: Lattice, p: np.ndarray, longest: int) -> np.ndarray:
    """Log probability of each distinct word under each language, summed over all its segmentations."""
    ends = forward(lattice, p, longest)[lattice.last]
    return np.stack([np.bincount(lattice.part_word, ends[:, i]) for i in range(p.shape[1])], 1)


def expected_counts(texts: list[bytes], pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``texts`` over all segmentations, for one language's ``p``."""
    lattice = segmentations(texts, pieces)
    a = forward(lattice, p[:, None], pieces.longest)[:, 0]
    # share of the ways to the piece's end that come through the piece
    share = np.exp(a[lattice.start] - a[lattice.end]) * p[lattice.piece]
    passed = np.zeros(len(a))
    passed[lattice.last] = np.bincount(lattice.word)[lattice.part_word] if len(a) else 0
    for lo, hi in reversed(list(pairwise(lattice.steps.tolist()))):
        share[lo:hi] *= passed[lattice.end[lo:hi]]
        np.add.at(passed, lattice.start[lo:hi], share[lo:hi])
    return np.bincount(lattice.piece, share, len(p))


class Model(NamedTuple):
    pieces: Pieces
    languages: list[str]
    p: np.ndarray


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """The first ``per_language`` different texts of each language by a hash of the text; needs lang and text.

    Only hashes are ranked, so copies take no place and whole texts are not sorted.
    """
    rows = labelled.withColumn("key", F.xxhash64("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    first = rows.select("lang", "key").distinct().withColumn("turn", turn).where(F.col("turn") <= per_language)
    first = written(first.select("lang", "key"), "language-sample-keys")
    chosen = maybe_among(rows, "key", first, "key").where("maybe").join(first, ["lang", "key"])
    return chosen.groupBy("lang", "key").agg(F.min("text").alias("text")).select("lang", "text")


def train(labelled: DataFrame, pieces: Pieces, text: str = "text", lang: str = "lang", per_language: int = 1000, rounds: int = 3) -> Model:
    """Estimate each language's piece probabilities by expectation-maximisation.

    At most ``per_language`` different texts of each language are used, in the
    order of a hash of the text; rows without a language or text are skipped. Sums by
    language and piece reach the driver, not texts.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sample = written(training_sample(rows, per_language), "language-sample")
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    p = np.full((len(pieces.hashes), len(languages)), 1 / len(pieces.hashes))
    for _ in range(rounds if languages else 0):
        sums = sample.repartition("lang", F.pmod(F.xxhash64("text"), F.lit(8))).mapInArrow(_count(Model(pieces, languages, p)), "lang int, piece int, n double")
        found = sums.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(p.shape, 0.01)
        np.add.at(counts, (found.piece.to_numpy(), found.lang.to_numpy()), found.n.to_numpy())
        p = counts / counts.sum(axis=0)
    return Model(pieces, languages, p)


def _count(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), object)
                for i, lang in enumerate(model.languages):
                    own = [texts[k] for k in np.flatnonzero(langs == lang)]
                    if own:
                        n = expected_counts(own, model.pieces, np.ascontiguousarray(model.p[:, i]))
                        piece = np.flatnonzero(n)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(piece), i, np.int32)), pa.array(piece.astype(np.int32)), pa.array(n[piece])], ["lang", "piece", "n"])

    return run


def _has_letter(text: bytes) -> bool:
    return text.translate(PURE_WORDS).strip() != b"" and any(c.isalpha() for c in text.decode("utf-8", "replace"))


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    The whole text counts. A null text, one without a letter, or any text when
    no language was learned is ``und`` with score 0. Existing columns of these
    names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if model.languages:
                    lattice = segmentations(texts, model.pieces)
                    by_word = word_scores(lattice, model.p, model.pieces.longest)
                    total = np.stack([np.bincount(lattice.doc, by_word[lattice.word, i], len(texts)) for i in range(len(model.languages))], 1)
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    share /= share.sum(axis=1, keepdims=True)
                    for i, t in enumerate(texts):
                        if _has_letter(t):
                            found[i], score[i] = model.languages[share[i].argmax()], share[i].max()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found), pa.array(score)], schema.names)

    return kept.mapInArrow(run, schema)
