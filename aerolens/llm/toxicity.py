"""Toxicity by a classifier chain over words, word beginnings and writing style.

Categories are predicted one after the other. Each model is linear and also
sees the probabilities of the categories before it; while training, those come
from models that did not see the document (out-of-fold), as they will later.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from aerolens.llm.words import LETTER_WORDS, text_slices

FOLDS = 4
STEMS = (4, 5, 6)
#: A beginning is frequent if it starts several distinct words, at least one in this many.
FREQUENT = 200
LETTERS_LOW = bytes(range(97, 123))
LETTERS_UP = bytes(range(65, 91))
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[]^_{|}~"


class Link(NamedTuple):
    """One linear model of the chain: weights by feature, by earlier category, and a constant."""

    category: str
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


class Chain(NamedTuple):
    features: dict[bytes, int]
    links: list[Link]


def beginnings(word: bytes) -> list[bytes]:
    """The first letters of a word, which its inflected and compound forms share."""
    return [word[:k] for k in STEMS if len(word) >= k]


def is_frequent(n_started: int, n_distinct: int) -> bool:
    """Whether a beginning marks the text; one chance word, repeated or not, does not."""
    return n_started >= 2 and n_started * FREQUENT >= n_distinct


def style_features(text: bytes, words: list[bytes], distinct: int) -> list[bytes]:
    """Classes of the shares of marks, capitals and repeated words, on a scale of powers of two."""
    size = len(text) + 1
    shares = (
        (b"marks", (len(text) - len(text.translate(None, MARKS))) / size),
        (b"capitals", (len(text) - len(text.translate(None, LETTERS_UP))) / size),
        (b"repeats", 1 - distinct / max(len(words), 1)),
    )
    return [b"~%s %d" % (name, max(round(log2(share + 2**-8)), -8)) for name, share in shares]


def text_features(text: bytes) -> set[bytes]:
    """Words, beginnings (^), frequent beginnings (+) and style classes (~) of a text."""
    words = text.translate(LETTER_WORDS).split()
    distinct = set(words)
    started = Counter(start for word in distinct for start in beginnings(word))
    frequent = (b"+" + start for start, n in started.items() if is_frequent(n, len(distinct)))
    return {*distinct, *(b"^" + start for start in started), *frequent, *style_features(text, words, len(distinct))}


def _count_features(categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                marks = list(zip(*(part.column(c).to_pylist() for c in categories)))
                seen, of = Counter(), [Counter() for _ in categories]
                for text, row in zip(texts, marks):
                    found = text_features(text)
                    seen.update(found)
                    for counts, mark in zip(of, row):
                        if mark:
                            counts.update(found)
                names = list(seen)
                columns = [pa.array(names, pa.binary()), pa.array([seen[n] for n in names], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array([c[n] for n in names], pa.int64()) for c in of], ["feature", "n", *categories])

    return run


def _telling_features(sample: DataFrame, categories: list[str], n_docs: int, positives: dict[str, int], per_category: int) -> list[bytes]:
    """The features whose presence tells most about each category, by the G-test.

    A feature must be significant after a correction for all features tested;
    otherwise chance words would crowd out the telling ones in small samples.
    """
    schema = "feature binary, n long, " + ", ".join(f"`{c}` long" for c in categories)
    sums = sample.mapInArrow(_count_features(categories), schema).groupBy("feature").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories])
    sums = sums.where("n >= 3").persist()
    least = log(max(sums.count(), 1) / 0.05)
    chosen: dict[bytes, None] = {}
    for c in categories:
        share = positives[c] / n_docs

        def term(observed, expected):
            return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

        hit, n = F.col(c), F.col("n")
        g = term(hit, n * share) + term(n - hit, n * (1 - share)) + term(positives[c] - hit, (n_docs - n) * share + 1e-9) + term(n_docs - n - positives[c] + hit, (n_docs - n) * (1 - share) + 1e-9)
        chosen |= dict.fromkeys(bytes(r.feature) for r in sums.where(g >= least).orderBy(g.desc(), "feature").limit(per_category).select("feature").collect())
    sums.unpersist()
    return list(chosen)


def _present(features: dict[bytes, int]):
    """A function from text to the indices of its known features; remembers what words it has seen."""
    memo: dict[bytes, tuple[list[int], list[int]]] = {}

    def known(names: list[bytes]) -> list[int]:
        return [features[name] for name in names if name in features]

    def find(text: bytes) -> list[int]:
        words = text.translate(LETTER_WORDS).split()
        distinct, started = set(words), Counter()
        found = set(known(style_features(text, words, len(distinct))))
        for word in distinct:
            ids = memo.get(word)
            if ids is None:
                if len(memo) > 300_000:
                    memo.clear()
                starts = beginnings(word)
                ids = memo[word] = known([word, *(b"^" + s for s in starts)]), known([b"+" + s for s in starts])
            if ids[0]:
                found.update(ids[0])
            for i in ids[1]:
                started[i] += 1
        return sorted(found.union(i for i, n in started.items() if is_frequent(n, len(distinct))))

    return find


def fit_linear(row: np.ndarray, column: np.ndarray, dense: np.ndarray, y: np.ndarray, n_features: int, ridge: float = 1.0, steps: int = 150):
    """Logistic regression on sparse 0/1 features and a few dense ones, by gradient steps scaled per weight."""
    n, width = len(y), n_features + dense.shape[1] + 1
    w, mean, spread = np.zeros(width), np.zeros(width), np.zeros(width)
    full = np.concatenate([dense, np.ones((n, 1))], 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(np.bincount(row, w[column], n) + full @ w[n_features:])))
        grad = np.concatenate([np.bincount(column, (p - y)[row], n_features), full.T @ (p - y)]) / n + ridge / n * np.append(w[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        w -= 0.1 * (1 - t / (steps + 1)) * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-9)
    return w[:n_features], w[n_features:-1], w[-1]


def _probability(row, column, dense, n, model):
    return 1 / (1 + np.exp(-(np.bincount(row, model[0][column], n) + dense @ model[1] + model[2])))


def train(docs: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text", max_documents: int = 20_000, per_category: int = 400) -> Chain:
    """Fit the chain on at most ``max_documents`` labelled documents, chosen by a hash of their key.

    ``labels`` has ``key`` and one 0/1 column for each category, in the order
    of the chain; rows with a null count as unlabelled. A category that no
    document or every document of the sample has is predicted as that
    constant. Only the ``per_category`` most telling features of the sample,
    and which of them each sampled document has, reach the driver.
    """
    marked = labels.select(F.col(key), *[F.col(c).cast("int").alias(c) for c in categories]).dropna().dropDuplicates([key])
    marked = marked.orderBy(F.xxhash64(key), key).limit(max_documents)
    # at most max_documents rows of a few numbers each
    sample = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(marked), key)
    counts = sample.agg(F.count("*").alias("_n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not counts["_n"]:
        return Chain({}, [Link(c, np.zeros(0), np.zeros(i), -9.0) for i, c in enumerate(categories)])
    names = _telling_features(sample, categories, counts["_n"], counts.asDict(), per_category)
    features = {f: i for i, f in enumerate(names)}

    def featurise(batches):
        find = _present(features)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                columns = [part.column(c) for c in (key, *categories)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([find(t) for t in texts], pa.list_(pa.int32()))], [key, *categories, "found"])

    schema = StructType([*[sample.schema[c] for c in (key, *categories)], StructField("found", ArrayType(IntegerType()))])
    rows = sorted(sample.mapInArrow(featurise, schema).collect(), key=lambda r: r[0])
    n = len(rows)
    row = np.repeat(np.arange(n), [len(r.found) for r in rows])
    column = np.array([i for r in rows for i in r.found], np.int64)
    fold = np.random.default_rng(5).permutation(n) % FOLDS
    earlier, links = np.zeros((n, 0)), []
    for c in categories:
        y = np.array([r[c] for r in rows], float)
        model = _fit(row, column, earlier, y, len(names), np.ones(n, bool))
        links.append(Link(c, *model))
        held_out = np.zeros(n)
        for k in range(FOLDS):
            part = _fit(row, column, earlier, y, len(names), fold != k)
            held_out[fold == k] = _probability(row, column, earlier, n, part)[fold == k]
        earlier = np.column_stack([earlier, held_out])
    return Chain(features, links)


def _fit(row, column, dense, y, n_features, use):
    if y[use].sum() in (0, use.sum()):
        return np.zeros(n_features), np.zeros(dense.shape[1]), 9.0 if y[use].any() else -9.0
    at, own = np.cumsum(use) - 1, use[row]
    return fit_linear(at[row[own]], column[own], dense[use], y[use], n_features)


def score(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add ``p_<category>``, a probability, for every category of the chain.

    The whole text counts. Null and empty texts have no words and get the
    probabilities of such a text. Existing columns of these names are replaced.
    """
    names = [f"p_{link.category}" for link in chain.links]
    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *[StructField(n, DoubleType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _present(chain.features)
        for batch in batches:
            for part, texts in text_slices(batch, text):
                found = [find(t) for t in texts]
                row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
                column = np.array([i for f in found for i in f], np.int64)
                p = np.zeros((len(texts), 0))
                for link in chain.links:
                    p = np.column_stack([p, _probability(row, column, p, len(texts), link[1:])])
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(c) for c in p.T]], [*part.schema.names, *names])

    return kept.mapInArrow(run, schema)
