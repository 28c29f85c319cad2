"""Main text of web pages by a conditional random field over their text blocks.

A page is a sequence of text blocks, the leaves of its element tree. Each
block has features of the elements around it and of its text, and a
linear-chain model decides for all blocks of a page together which of them
belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from aerolens.llm.layouts import LAYOUTS, TEXTS
from aerolens.llm.words import text_slices

#: Elements that stand inside a line of text; any other element begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style title template noscript svg math iframe object canvas audio video textarea".split())
#: Elements that a new one of the given kind closes if it is still open.
CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Words in class, id and role that tell what an element is for.
PURPOSES = {
    "ads": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner",
    "comments": "comment comments disqus reply replies discussion respond responses",
    "side": "sidebar side aside widget widgets related recommended recommendations complementary trending popular",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs toc search",
    "foot": "footer foot contentinfo copyright legal colophon",
    "head": "header head masthead topbar logo branding tagline",
    "social": "share sharing social follow tags byline meta",
    "content": "content article post entry story body main text",
}
PURPOSE_OF = {word: purpose for purpose, words in PURPOSES.items() for word in words.split()}
#: Words long enough to be recognised at either end of a run-together name such as commentlist or leftsidebar.
LONG_WORDS = tuple(word for word in PURPOSE_OF if len(word) >= 6)
COPYRIGHT = re.compile(r"©|\(c\) ?\d{4}|^copyright\W{0,3}(\(c\)\W?)?\d{4}", re.IGNORECASE)
TAGS = {
    "nav": "nav", "aside": "aside", "footer": "footer", "form": "form", "button": "form", "select": "form", "fieldset": "form", "menu": "nav",
    "dialog": "dialog", "article": "article", "main": "main", "li": "list", "table": "table", "p": "paragraph", "blockquote": "paragraph",
    "pre": "paragraph", **{f"h{i}": "heading" for i in range(1, 7)},
}
FEATURES = [
    "always", *dict.fromkeys(TAGS.values()), "page header", "article header", "hidden", *PURPOSES, "purpose against content",
    "few words", "a sentence", "a paragraph", "ends a sentence", "mostly links", "copyright sign",
]
BIT = {name: 1 << i for i, name in enumerate(FEATURES)}
_UNWANTED = sum(BIT[p] for p in PURPOSES if p != "content")
_ARTICLE = BIT["article"] | BIT["main"] | BIT["content"]


class Block(NamedTuple):
    text: str
    features: int
    wanted: bool


@lru_cache(maxsize=10_000)
def _purpose(names: str) -> int:
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    known = {w for w in words if w in PURPOSE_OF}
    known |= {k for w in words if w not in PURPOSE_OF for k in LONG_WORDS if w.startswith(k) or w.endswith(k)}
    return sum(BIT[p] for p in {PURPOSE_OF[w] for w in known})


class _Blocks(HTMLParser):
    """Collects the text blocks of a page; elements left open or closed twice do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = [("", BIT["always"], False)]
        self.text: list[str] = []
        self.linked, self.links, self.unseen = 0, 0, 0
        self.around: tuple[str, int, bool] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            closed = CLOSES.get(tag, ())
            if self.open[-1][0] in closed:
                self.pop(len(self.open) - 1)
            elif any(o[0] == "p" for o in self.open[-4:]):  # a paragraph ends where the next block begins
                self.pop(max(i for i, o in enumerate(self.open) if o[0] == "p"))
        if tag in VOID:
            return
        _, features, wanted = self.open[-1]
        if tag == "header":
            features |= BIT["article header" if features & _ARTICLE else "page header"]
        elif tag in TAGS:
            features |= BIT[TAGS[tag]]
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag != "body":
                features |= _purpose(value)
            elif name == "hidden" or name == "style" and value and re.search(r"display:\s*none", value):
                features |= BIT["hidden"]
            elif name == "main-text":
                wanted = True
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        self.open.append((tag, features, wanted))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.pop(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def pop(self, size):
        for tag, _, _ in self.open[size:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[size:]

    def handle_data(self, data):
        if not self.unseen:
            if self.around is None and not data.isspace():
                self.around = self.open[-1]
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            _, features, wanted = self.around or self.open[-1]
            words = text.count(" ") + 1
            features |= BIT["few words" if words <= 5 else "a sentence" if words <= 25 else "a paragraph"]
            if text[-1] in ".!?:;…\"'”»":
                features |= BIT["ends a sentence"]
            if 2 * self.linked > len(text):
                features |= BIT["mostly links"]
            if COPYRIGHT.search(text):
                features |= BIT["copyright sign"]
            if features & _UNWANTED and features & _ARTICLE:
                features |= BIT["purpose against content"]
            self.blocks.append(Block(text, features, wanted))
        self.text, self.linked, self.around = [], 0, None


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; character references are decoded and white space is one blank."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class Field(NamedTuple):
    """Weights for "is main text" by feature, and for a block's state after the one before it."""

    weights: np.ndarray
    moves: np.ndarray


def _matrix(blocks: list[Block]) -> np.ndarray:
    return np.array([[b.features >> i & 1 for i in range(len(FEATURES))] for b in blocks], float)


def labelled_pages() -> list[list[Block]]:
    return [page_blocks(re.sub(r"\b[SMLN]\b", lambda m: TEXTS[m[0]], page)) for page in LAYOUTS]


def train(pages: list[list[Block]], rounds: int = 400, ridge: float = 0.01) -> Field:
    """Fit the field by gradient ascent on the likelihood of whole label sequences."""
    data = [(_matrix(p), np.array([int(b.wanted) for b in p])) for p in pages if p]
    w, moves = np.zeros(len(FEATURES)), np.zeros((2, 2))
    for t in range(rounds):
        grad, grad_moves = -ridge * w, -ridge * moves
        for x, y in data:
            unary = np.exp(np.stack([np.zeros(len(x)), np.clip(x @ w, -30, 30)], 1))
            step = np.exp(moves)
            a, b = unary.copy(), np.ones_like(unary)
            a[0] /= a[0].sum()
            for i in range(1, len(x)):
                a[i] *= a[i - 1] @ step
                a[i] /= a[i].sum()
            for i in range(len(x) - 2, -1, -1):
                b[i] = step @ (unary[i + 1] * b[i + 1])
                b[i] /= b[i].sum()
            p = a * b
            p /= p.sum(1, keepdims=True)
            grad = grad + x.T @ (y - p[:, 1])
            for i in range(1, len(x)):
                pair = a[i - 1][:, None] * step * (unary[i] * b[i])[None, :]
                grad_moves = grad_moves - pair / pair.sum()
                grad_moves[y[i - 1], y[i]] += 1
        rate = 0.1 * (1 - t / rounds)
        w, moves = w + rate * grad, moves + rate * grad_moves / 4
    return Field(w, moves)


def main_blocks(blocks: list[Block], field: Field, score) -> list[str]:
    """Texts of the blocks that the most likely labelling of the page calls main text (Viterbi)."""
    (stay_out, enter), (leave, stay_in) = field.moves.tolist()
    out, inside, back = 0.0, 0.0, []
    for i, block in enumerate(blocks):
        unary = score(block.features)
        if i == 0:
            inside = unary
            continue
        to_out, to_in = inside + leave > out + stay_out, inside + stay_in > out + enter
        back.append((to_out, to_in))
        out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + unary
    state, kept = inside > out, []
    for i in range(len(blocks) - 1, -1, -1):
        if state:
            kept.append(blocks[i].text)
        if i:
            state = back[i - 1][state]
    return kept[::-1]


def extract_main_text(pages: DataFrame, html: str = "html", field: Field | None = None) -> DataFrame:
    """Replace column ``html`` by ``text``, the article without menus, notices, adverts, comments and the like.

    Blocks are joined by an empty line. A null or empty page, and a page
    without an article, has an empty text. ``field`` defaults to a model
    trained on the labelled pages that come with this module.
    """
    field = field or train(labelled_pages())
    kept = pages.drop(*({"text"} - {html}))
    others = [f for f in kept.schema.fields if f.name != html]
    schema = StructType([*others, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = field.weights.tolist()
        score = cache(lambda features: sum(w for i, w in enumerate(weights) if features >> i & 1))
        for batch in batches:
            for part, sources in text_slices(batch, html):
                texts = ["\n\n".join(main_blocks(page_blocks(s.decode()), field, score)) for s in sources]
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in others], pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(run, schema)
