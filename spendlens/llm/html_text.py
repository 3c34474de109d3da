"""Extract the main text of web pages.

A page becomes the sequence of its text blocks, each with the tags, classes and
ids that enclose it.  A bidirectional LSTM labels every block knowing the whole
sequence, and the blocks of the article are joined.  The model is trained on
pages composed here: known kinds of page parts around words of the collection.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import lstm
from spendlens.llm.words import pieces, split_words

SAMPLE_PAGES = 200
TRAINING_PAGES = 1500
PATH_SIZE, WORD_SIZE = 288, 32

# Scripts and the like run to the end of the page if they are not closed, as in browsers; a noscript that is not closed is a mere tag.
# An empty <title/> or <style/> stands in drawings.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|textarea|iframe|(?:style|title)(?![^<>]*/>))\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<noscript\b(?:[^>"']|"[^"]*"|'[^']*')*+>[^<]*+(?:<(?!/?noscript\b)[^<]*+)*+</noscript\s*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time "
             "tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page, if they are closed.
HIDDEN = set("noscript select svg template".split())

#: What encloses main text, and what encloses the rest, in the pages that the model learns from.
MAIN = ["article", "main", "main article", "div content", "div main content", "div post body", "div article body", "div entry content",
        "section story", "div page text", "article div post content", "div"]
REST = ["nav", "header", "footer", "aside", "form", "header nav", "div nav", "div menu", "div ad", "div ads banner", "div advert",
        "div sponsored promo", "div sidebar", "aside widget", "div cookie notice", "div consent banner", "div notice", "div newsletter form",
        "section comments", "div comment list", "div comment body", "article comment", "div related links", "div share social",
        "div breadcrumb", "div site header", "div page footer", "div login form", "div popup", "div pagination", "div disclaimer"]
REST_INSIDE = ["aside", "div ad", "div share social", "div related links", "form", "div newsletter form", "section comments",
               "div comment body", "div notice", "nav"]
#: Words that such blocks often hold.
REST_WORDS = ("© copyright all rights reserved privacy policy terms cookies accept subscribe newsletter sign in log share tweet follow us "
              "related read more next previous home about contact menu search reply comments posted by advertisement sponsored").split()

#: Of the composed pages, the share whose part names say nothing.
UNNAMED = 0.3
#: Words from which a text without links and names passes for a part of the article.
NOTICE_WORDS = 12
#: Elements that say what a part of a page is for.
SPEAKING = set("article main nav header footer aside form section".split())
PLAIN = set("html body div ul ol li dl dt dd p h1 h2 h3 h4 blockquote table tr td th".split()) | INLINE
#: Other names are as good as none, since the model has not learned them.
KNOWN = PLAIN | SPEAKING | {n for part in (*MAIN, *REST, *REST_INSIDE, "wrapper page container") for n in part.split()}


def _hidden_ends(marks: list[re.Match]) -> dict[int, int]:
    """Where hidden elements end, by where they start; those that are empty or never closed are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    for m in marks:
        tag = (m[3] or "").lower()
        if tag in HIDDEN:
            if not m[2]:
                if tag != "svg" or not m[4].endswith("/"):
                    opened[tag].append(m.start())
            elif opened[tag]:
                ends[opened[tag].pop()] = m.end()
    return ends


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, float]]:
    """The text blocks of a page in order: what encloses it, its text, and the share of it in links.

    Tags need not be closed or well nested.  Scripts, styles, titles, comments
    and what ``HIDDEN`` elements enclose are not text.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, at, path = 0, 0, ()

    def flush():
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            yield path, joined, min(1.0, linked / len(joined))

    marks = list(_MARKUP.finditer(page))
    ends = _hidden_ends(marks)
    for m in [*marks, None]:
        if m and m.start() < at:
            continue
        part = page[at:m.start() if m else len(page)]
        if part:
            if not text:
                path = tuple(x for _, names in stack for x in names)
            text.append(part)
            linked += len(part) * any(tag == "a" for tag, _ in stack)
        if m is None:
            break
        at = ends.get(m.start(), m.end())
        tag = (m[3] or "").lower()
        if not tag or tag in HIDDEN:
            continue
        if tag not in INLINE:
            yield from flush()
            text, linked = [], 0
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                # a new one ends an open one, with what was left open inside it
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                    elif stack[i][0] in INLINE:
                        continue
                    break
            names = [p.lower() for n in _NAMES.findall(m[4]) for p in _PARTS.findall(" ".join(n))] if m[4] else []
            stack.append((tag, (tag, *names)))
    yield from flush()


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names around a block, with its nearest four again by themselves."""
    path = tuple(name for name in path if name in KNOWN)
    v = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        if name not in INLINE:
            v[zlib.crc32(name.encode()) % (PATH_SIZE * 2 // 3)] = 1
    for name in path[-4:]:
        v[PATH_SIZE * 2 // 3 + zlib.crc32(name.encode()) % (PATH_SIZE // 3)] = 1
    return v


def _vectors(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """A vector for each block: path, hashed words, length, links and marks."""
    raw = [text.encode() for _, text, _ in found]
    sizes = np.array([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    words = split_words(data, np.concatenate([[0], np.cumsum(sizes)]))
    counts = np.diff(words.first)
    x = np.zeros((len(found), PATH_SIZE + WORD_SIZE + 3), np.float32)
    x[:, :PATH_SIZE] = [_path_vector(path) for path, _, _ in found]
    np.add.at(x, (np.repeat(np.arange(len(found)), counts), PATH_SIZE + (words.hashes % np.uint64(WORD_SIZE)).astype(np.int64)), 1)
    x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] /= np.maximum(counts, 1)[:, None]
    x[:, -3] = np.log1p(counts) / 4
    x[:, -2] = [linked for _, _, linked in found]
    x[:, -1] = [text[-1] in ".!?:;" for _, text, _ in found]
    return x


def compose_pages(words: list[str], pages: int, seed: int = 0) -> Iterator[tuple[list, np.ndarray]]:
    """Labelled block sequences, made up for training, with running text drawn from ``words``."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]

    def run(n: int, extra: float = 0.0) -> str:
        at = rng.integers(max(1, len(words) - n))
        return " ".join(pick(REST_WORDS) if rng.random() < extra else w for w in words[at:at + n]) or "text"

    def rest(outer: tuple[str, ...], names: str) -> list:
        path = (*outer, *names.split())
        if rng.random() < 0.5:
            kind, whole = pick([(("ul", "li", "a"), 1.0), (("ul", "li", "a"), 1.0), (("a",), rng.uniform(0.6, 1))])
            return [((*path, *kind), run(rng.integers(1, 4), 0.3), whole) for _ in range(rng.integers(1 if whole < 1 else 2, 8))]
        kind, usual = pick([(), ("p",), ("span",), ("div",)]), rng.uniform(0, 0.7)
        return [((*path, *kind), run(int(rng.integers(1, 40)), usual), float(rng.random() < 0.2)) for _ in range(rng.integers(1, 4))]

    def unnamed(found: list, labels: list) -> tuple[list, list]:
        """The same page by an author who uses plain elements only, without long notices: nothing would tell them from the article."""
        plain = lambda path: tuple("div" if n in SPEAKING else n for n in path if n in PLAIN or n in SPEAKING)
        left = [((plain(path), text, linked), label) for (path, text, linked), label in zip(found, labels)
                if label or linked or text.count(" ") < NOTICE_WORDS]
        return [block for block, _ in left], [label for _, label in left]

    for _ in range(pages):
        top = ("html", "body", *pick([(), (), ("div", "wrapper"), ("div", "page", "container")]))
        found, labels = [], []

        def add(items: list, label: int) -> None:
            found.extend(items)
            labels.extend([label] * len(items))

        for _ in range(rng.integers(0, 4)):
            add(rest(top, pick(REST)), 0)
        inner = (*top, *pick(MAIN).split())
        open_tags = pick([(), (), ("p", "b"), ("b",)])
        if rng.random() < 0.8:
            add([((*inner, *pick([("h1",), ("h1",), ("h2",), ("header", "h1")])), run(int(rng.integers(1, 12))), 0.0)], 1)
        for _ in range(rng.integers(1, 14)):
            kind = pick([("p",)] * 6 + [("h2",), ("blockquote", "p"), ("ul", "li"), ("div",), ("table", "tr", "td")])
            add([((*inner, *open_tags, *kind), run(int(np.exp(rng.uniform(0, 5.5)))), float(rng.random() < 0.05))], 1)
            if rng.random() < 0.06:
                add(rest(inner, pick(REST_INSIDE)), 0)
        for _ in range(rng.integers(0, 4)):
            add(rest(top, pick(REST)), 0)
        if rng.random() < UNNAMED:
            found, labels = unnamed(found, labels)
        yield found, np.array(labels, np.float32)


def train(pages: DataFrame, column: str = "html", sample: int = SAMPLE_PAGES) -> lstm.Weights:
    """Fit the block labeller; the words come from at most ``sample`` different pages.

    They are chosen by a hash of their content, and only then are these pages read.
    """
    hashed = pages.where(F.col(column).isNotNull()).select(F.col(column).alias("page"), F.xxhash64(column).alias("order"))
    chosen = [r["order"] for r in hashed.select("order").distinct().orderBy("order").limit(sample).collect()]
    some = hashed.where(F.col("order").isin(chosen)).groupBy("order").agg(F.min("page").alias("page"))
    texts = [r["page"] for r in sorted(some.collect())]
    words = [w for t in texts for _, text, _ in blocks(t) for w in text.split()] or REST_WORDS
    sequences, labels = zip(*((_vectors(found), y) for found, y in compose_pages(words, TRAINING_PAGES)))
    return lstm.fit(list(sequences), list(labels))


def _main_texts(model: lstm.Weights, pages: list[str]) -> list[str]:
    found = [list(blocks(p)) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
    while order:
        # pages of similar length together, so that little is padding
        rows = max(1, min(256, 20_000 // len(found[order[-1]])))
        some, order = order[-rows:], order[:-rows]
        every = _vectors([b for i in some for b in found[i]])
        x, mask = lstm.pad(np.split(every, np.cumsum([len(found[i]) for i in some])[:-1]))
        good = lstm.predict(model, x, mask) > 0
        for k, i in enumerate(some):
            out[i] = " ".join(text for (_, text, _), keep in zip(found[i], good[:, k]) if keep)
    return out


def extract_text(pages: DataFrame, model: lstm.Weights, column: str = "html") -> DataFrame:
    """Replace the page by ``text``, its main text.

    White space within a block becomes one space and blocks are joined by one
    space, in page order.  A ``text`` column that is there already gives way.  Null and empty pages, and pages without an article,
    give an empty text.
    """
    others = [c for c in pages.columns if c not in (column, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column, 2 << 20):
                texts = _main_texts(model, [p or "" for p in piece.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in others], pa.array(texts, pa.string())], [*others, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*others).schema]
    return pages.mapInArrow(run, ", ".join([*fields, "text string"]))
