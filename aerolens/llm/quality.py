"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules reject what is plainly not prose. Further measures get a cutoff
for each stratum only if labelled holdouts prove, by an exact binomial bound
on what all cutoffs reject together, that few good documents are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerolens.llm.words import BLANK_WORDS, spans_hash, split_words, text_slices, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Cutoffs tried for each measure, from the one that rejects least to the one that rejects most.
STEPS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _repeated(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one of the same text exists, and whether one came before."""
    order = np.lexsort((h, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (h[order][1:] == h[order][:-1])
    earlier, any_other = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    n = len(texts)
    words = split_words(texts, BLANK_WORDS)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate([[0], bounds[:-1]])
    # code points are the bytes that do not continue a character
    chars = np.add.reduceat(~_BLANK[data] & ((data & 0xC0) != 0x80), starts, dtype=np.int64)
    symbols = np.add.reduceat(_SYMBOL[data], starts, dtype=np.int64)

    ends = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], ends[:-1] + 1])
    solid = np.concatenate([[0], np.cumsum(~_BLANK[data])])
    filled = solid[ends] > solid[begins]
    begins, ends = begins[filled], ends[filled]
    line_doc = np.searchsorted(bounds, begins, "right")
    _, copies = _repeated(line_doc, spans_hash(data, begins, ends))

    at, h = windows(words, WINDOW)
    twice, _ = _repeated(words.doc[at], h)
    cover = np.bincount(at[twice], minlength=len(words.doc) + 1) - np.bincount(at[twice] + WINDOW, minlength=len(words.doc) + 1)
    covered = np.cumsum(cover)[: len(words.doc)] > 0
    return {
        "n_words": words.per_doc, "word_chars": chars, "n_symbols": symbols,
        "n_dup_lines": np.bincount(line_doc[copies], minlength=n), "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
    }


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the COUNTS of each whole text; a null text counts as empty."""
    kept = docs.drop(*[c for c in COUNTS if c != text])
    others = [f for f in kept.schema.fields if f.name != text]
    schema = StructType([*others, *[StructField(c, LongType()) for c in COUNTS]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                counts = measure(texts)
                columns = [part.column(f.name) for f in others] + [pa.array(counts[c], pa.int64()) for c in COUNTS]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.mapInArrow(run, schema)


def base_failed() -> Column:
    """Fewer than 10 words, or more than a fifth of the words inside repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def measures() -> dict[str, Column]:
    """Shares between 0 and 1 that are high in bad texts, those that are rarest in prose first."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.least(F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), F.lit(1.0)),
        "long_words": F.greatest(F.lit(0.0), F.lit(1.0) - 12 * words / F.greatest("word_chars", F.lit(1))),
        "copied_lines": F.least(F.col("n_dup_lines") * 5 / words, F.lit(1.0)),
        "repeats": F.col("n_repeat_words") / words,
    }


def upper_bound(errors: int, n: int, delta: float) -> float:
    """Exact (Clopper-Pearson) upper confidence bound of a rate after ``errors`` in ``n`` trials."""
    if errors >= n:
        return 1.0

    def at_most(p: float) -> float:
        terms = [lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p) for k in range(errors + 1)]
        top = max(terms)
        return exp(top) * sum(exp(t - top) for t in terms)

    low, high = errors / n, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if at_most(mid) > delta else (low, mid)
    return high


def certify(counts: DataFrame, good: Column, stratum: str, risk: float = 0.02, delta: float = 0.05) -> DataFrame:
    """Cutoffs by stratum and measure: a document is rejected if its measure is above the cutoff.

    ``counts`` are the measured labelled documents and ``good`` says which of
    them must be kept. With probability 1 - ``delta``, the cutoffs of no
    stratum reject, all together, more than ``risk`` of its good documents.

    Each test asks whether one more step of one cutoff keeps the joint
    rejection within the risk. The tests of a stratum have a fixed order,
    measure by measure, and end at the first failure, so only the number of
    strata divides delta (Bonferroni). Measures after the failure get no
    cutoff, nor do strata with too few labels: four strata need 217 good
    documents each. One row of counts for each stratum reaches the driver.
    """
    tests, order, before = [], [], F.lit(False)
    for name, share in measures().items():
        for step in STEPS:
            tests.append(F.count_if(good & (before | (share > step))).alias(f"lost_{len(order)}"))
            order.append((name, step))
        before = before | (share > STEPS[-1])
    strata = counts.groupBy(F.col(stratum).alias("stratum")).agg(F.count_if(good).alias("n"), *tests).collect()
    rows = []
    for s in strata:
        passed = {}
        for i, (name, step) in enumerate(order):
            if not s.n or upper_bound(s[f"lost_{i}"], s.n, delta / len(strata)) > risk:
                break
            passed[name] = step
        rows += [(s.stratum, name, step) for name, step in passed.items()]
    return counts.sparkSession.createDataFrame(rows, "stratum string, measure string, cutoff double")


def judge(counts: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document is kept if it passes the fixed rules and exceeds no certified
    cutoff of its stratum; a null stratum is a stratum of its own.
    """
    table = {(r.stratum, r.measure): r.cutoff for r in cutoffs.collect()}
    above = F.lit(False)
    for (value, name), cutoff in sorted(table.items(), key=str):
        above = above | (F.col(stratum).eqNullSafe(F.lit(value)) & (measures()[name] > cutoff))
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~above)
