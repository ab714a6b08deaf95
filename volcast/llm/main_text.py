"""The main text of web pages, found by a recurrent labeller of their blocks.

A page becomes the sequence of its text blocks.  Each block is described by
its tag path, its hashed words and a few counts.  A small bidirectional LSTM
reads the whole sequence and marks the blocks of the main text, so a block is
judged by what surrounds it as well as by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

PATH_SLOTS, WORD_SLOTS, COUNTS = 96, 24, 6
HIDDEN = 16
SPLITTING = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select
summary table tbody td tfoot th thead title tr ul""".split())
HIDDEN_TAGS = frozenset("script style noscript template svg iframe object".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Containers of the main text and of everything else, as pages commonly name them.
MAIN = ("article", "main", "div.content", "div.post", "div.entry-content", "div.article-body", "section.story", "div.main")
OTHER = ("nav", "header", "footer", "aside", "form", "div.ad", "div.ads", "div.advert", "div.banner", "div.sidebar",
         "div.menu", "ul.menu", "div.comments", "section.comments", "div.comment", "ol.commentlist",
         "section.discussion", "div.replies", "div.responses", "div.respond", "div.reactions", "div.cookie",
         "div.cookie-notice", "div.notice", "div.popup", "div.newsletter", "div.related", "div.share", "div.breadcrumb",
         "div.header", "div.footer", "div.navigation", "button", "select", "title", "div.promo", "div.login")

#: What pages wrap around parts of their main text.
INNER = ("section", "div", "div.text", "div.body", "div.section", "blockquote", "figure", "ul")


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockParser(HTMLParser):
    """Cuts a page into text blocks at block-level tags; scripts and styles hold no text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[Block] = []
        self.fresh = True
        self.hidden: int | None = None  # place of the outermost hidden element in ``open``

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPLITTING:
            self.fresh = True
            if self.hidden is not None and self.open[self.hidden][0] == "svg" and tag != "title" and not any(
                    name == "foreignobject" for name, _ in self.open[self.hidden:]):
                self._close("svg")  # a drawing holds no blocks, so it was left open
            if self.hidden is None and any(name == "p" for name, _ in self.open[-4:]):  # a paragraph ends where the next block begins
                self._close("p")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in EMPTY_TAGS:
            if self.hidden is None and tag in HIDDEN_TAGS:
                self.hidden = len(self.open)
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.open.append((tag, f"{tag}.{named}" if named else tag))

    def _close(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                if self.hidden is not None and k <= self.hidden:
                    self.hidden = None
                return

    def handle_endtag(self, tag: str) -> None:
        self.fresh = self.fresh or tag in SPLITTING
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden is not None:
            return
        if self.fresh or not self.blocks:
            if not data.strip():
                return
            self.blocks.append(Block(tuple(label for name, label in self.open if name in SPLITTING)))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if any(name == "a" for name, _ in self.open[-4:]):
            self.blocks[-1].linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order; null or blank pages have none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def _slot(value: str, slots: int) -> int:
    return xxh3_64_intdigest(value.encode("utf-8", "surrogatepass")) % slots


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: names on its tag path, its words, counts of its characters, and how much text shares its place."""
    same: Counter = Counter()
    for block in blocks:
        for path in (block.path, block.path[:-1], None):
            same[path] += len(block.text)
    rows = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + COUNTS), np.float32)
    for row, block in zip(rows, blocks, strict=True):
        for label in block.path:
            for name in re.split(r"[\s._-]+", label.lower()):
                row[_slot(name, PATH_SLOTS)] = 1
        words = block.text.split()
        for word in words:
            row[PATH_SLOTS + _slot(word.lower(), WORD_SLOTS)] += 1
        row[PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] /= max(1, len(words))
        size = sum(map(len, words))
        row[-COUNTS:] = (np.log1p(len(words)) / 5, min(1, block.linked / (size + 1)),
                         sum(block.text.count(x) for x in ".,!?") / (len(words) + 1), len(block.path) / 10,
                         same[block.path] / (same[None] + 1), same[block.path[:-1]] / (same[None] + 1))
    return rows


class Labeller:
    """A bidirectional LSTM with one output per block, trained by Adam."""

    def __init__(self, seed: int = 3):
        rng, width = np.random.default_rng(seed), PATH_SLOTS + WORD_SLOTS + COUNTS
        self.weights = {}
        for way in ("right", "left"):
            self.weights[way] = rng.normal(0, 0.15, (width + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32)
            self.weights[way][-1, HIDDEN:2 * HIDDEN] += 1  # remembers by default
        self.weights["out"] = rng.normal(0, 0.15, (2 * HIDDEN + 1, 1)).astype(np.float32)

    @staticmethod
    def _gates(x: np.ndarray) -> np.ndarray:
        gates = 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        gates[..., 3 * HIDDEN:] = np.tanh(x[..., 3 * HIDDEN:])
        return gates

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> list[tuple]:
        """States while reading ``x`` (time, page, feature); masked steps keep the state."""
        weights, width = self.weights[way], x.shape[2]
        given = x @ weights[:width] + weights[-1]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        steps = []
        for t in range(len(x)) if way == "right" else range(len(x) - 1, -1, -1):
            gates = self._gates(given[t] + h @ weights[width:-1])
            i, f, o, g = np.split(gates, 4, axis=1)
            new_c = f * c + i * g
            on = mask[t][:, None]
            steps.append((t, h, c, gates, np.tanh(new_c)))
            h, c = on * o * steps[-1][4] + (1 - on) * h, on * new_c + (1 - on) * c
            steps[-1] += (h,)
        return steps

    def chances(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """The chance of each block to be main text."""
        states = np.ones((*mask.shape, 2 * HIDDEN + 1), np.float32)
        read = {}
        for k, way in enumerate(("right", "left")):
            read[way] = self._read(way, x, mask)
            for step in read[way]:
                states[step[0], :, k * HIDDEN:(k + 1) * HIDDEN] = step[5]
        found = 1 / (1 + np.exp(-np.clip((states @ self.weights["out"])[..., 0], -30, 30)))
        return (found, states, read) if keep else found

    def slopes(self, x: np.ndarray, mask: np.ndarray, marks: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        found, states, read = self.chances(x, mask, keep=True)
        error = ((found - marks) * mask / mask.sum())[..., None].astype(np.float32)
        slopes = {"out": np.einsum("tbh,tbo->ho", states, error)}
        back = error @ self.weights["out"].T
        for k, way in enumerate(("right", "left")):
            weights, width = self.weights[way], x.shape[2]
            slope, dh, dc = np.zeros_like(weights), 0.0, 0.0
            for t, h, c, gates, tanh_c, _ in reversed(read[way]):
                on = mask[t][:, None]
                dh = dh + back[t][:, k * HIDDEN:(k + 1) * HIDDEN]
                i, f, o, g = np.split(gates, 4, axis=1)
                inner = on * (dc + dh * o * (1 - tanh_c ** 2))
                d = np.concatenate((inner * g * i * (1 - i), inner * c * f * (1 - f), on * dh * tanh_c * o * (1 - o),
                                    inner * i * (1 - g ** 2)), axis=1)
                slope[:width] += x[t].T @ d
                slope[width:-1] += h.T @ d
                slope[-1] += d.sum(0)
                dh, dc = d @ weights[width:-1].T + (1 - on) * dh, inner * f + (1 - on) * dc
            slopes[way] = slope
        return slopes


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def _is_main(blocks: list[Block]) -> list[bool]:
    """Which blocks of a training page to use as main text: those in semantic tags or, without such tags, all but short and linked ones."""
    inside = [any(name.split(".")[0] in ("article", "main") for name in block.path) for block in blocks]
    sizes = [len(block.text) for block in blocks]
    return inside if any(inside) else [4 * size * len(sizes) >= sum(sizes) and 2 * block.linked < size
                                       for block, size in zip(blocks, sizes, strict=True)]


def _varied(blocks: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A training page: the page's own texts in containers as other sites name them.

    Extra blocks that belong to no article (menus, notices, reader comments and
    so on) are put between, within and after it.  Some of their containers have
    names that no site shares, so that nesting and place count as well.
    """
    main = str(rng.choice(MAIN)) if rng.random() < 0.75 else f"div.{rng.integers(1 << 30):x}"
    tagged = any(name.split(".")[0] in ("article", "main") for block in blocks for name in block.path)
    new, marks, texts = [], [], [block.text.split() for block in blocks]

    def other() -> str:
        return str(rng.choice(OTHER)) if rng.random() < 0.7 else f"div.{rng.integers(1 << 30):x}"

    def extra(within: float, most: int) -> None:
        inside = ("body", main, other()) if rng.random() < within else ("body", other())
        item, linked = ((), ("div",), ("ul", "li"))[rng.integers(3)], rng.random() < 0.3
        for _ in range(rng.integers(1, most)):
            words = texts[rng.integers(len(texts))]
            first = rng.integers(len(words))
            path = (*inside, *item, *(("p",) if rng.random() < 0.7 else ()))
            new.append(Block(path, [" ".join(words[first:first + rng.integers(1, 60)])]))
            new[-1].linked = len(new[-1].text) * int(linked)
            marks.append(0)

    inner, left = (), rng.integers(1, 8) if rng.random() < 0.35 else len(blocks)  # some articles are short
    for block, is_main in zip(blocks, _is_main(blocks), strict=True):
        if is_main and left == 0:
            continue
        left -= is_main
        if rng.random() < 0.06:
            extra(0.5, 5)
        if rng.random() < 0.1:
            inner = (str(rng.choice(INNER)),) if rng.random() < 0.3 else ()
        tail = block.path[-1:] if block.path and block.path[-1] in SPLITTING else ("p",)
        path = ("body", main, *inner, *tail) if is_main else ("body", other(), *tail) if not tagged or rng.random() < 0.5 else block.path
        new.append(Block(path, block.parts, block.linked))
        marks.append(int(is_main))
    for _ in range(rng.integers(3)):
        extra(0.6, 12)
    return new, marks


def train_labeller(pages: list[str], rounds: int = 20, batch: int = 16, longest: int = 80, seed: int = 3) -> Labeller:
    """Train on the texts of some pages, best with those that mark their main text with ``article`` or ``main``."""
    rng, model = np.random.default_rng(seed), Labeller(seed)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in model.weights.items()}
    parsed, step = [blocks for blocks in map(page_blocks, pages) if blocks], 0
    for k in range(rounds):
        speed = 0.01 * (1 - 0.9 * k / rounds)
        made = [_varied(blocks, rng) for blocks in parsed]
        pieces = [(block_features(blocks[k:k + longest]), np.array(marks[k:k + longest], np.float32))
                  for blocks, marks in made for k in range(0, len(blocks), longest)]
        order = rng.permutation(len(pieces))
        for first in range(0, len(order), batch):
            chosen = [pieces[k] for k in order[first:first + batch]]
            x, mask = _padded([features for features, _ in chosen])
            marks = _padded([marks[:, None] for _, marks in chosen])[0][..., 0]
            step += 1
            for name, slope in model.slopes(x, mask, marks).items():
                one, two = moments[name]
                one += 0.1 * (slope - one)
                two += 0.01 * (slope ** 2 - two)
                model.weights[name] -= speed * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
    return model


def extract(model: Labeller, pages: list[str | None]) -> list[str]:
    """The main text of each page: its marked blocks in order, joined by single spaces."""
    parsed = [page_blocks(html) for html in pages]
    out = [""] * len(pages)
    order = sorted((k for k, blocks in enumerate(parsed) if blocks), key=lambda k: len(parsed[k]))
    while order:
        longest = len(parsed[order[-1]])
        group = [order.pop() for _ in range(min(len(order), max(1, 20_000 // longest)))]
        found = model.chances(*_padded([block_features(parsed[k]) for k in group]))
        for column, k in enumerate(group):
            out[k] = " ".join(b.text for b, p in zip(parsed[k], found[:, column], strict=False) if p >= 0.5)
    return out


def main_texts(pages: DataFrame, max_training: int = 300) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``.

    The labeller learns from at most ``max_training`` pages, chosen by a hash of
    their id, first of all from those with semantic tags.  Null and empty pages
    have an empty text.  Other columns stay, apart from any named text or n_chars.
    """
    # Ids are chosen first, so that no more than the chosen pages are sent.
    marked = F.coalesce(F.lower("html").rlike("<(article|main)[ >]"), F.lit(False))
    chosen = pages.where("html <> ''").select("page_id", marked.alias("marked")).orderBy(
        F.desc("marked"), F.xxhash64("page_id"), "page_id").limit(max_training).select("page_id").distinct()
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").dropDuplicates(["page_id"]).orderBy("page_id").collect()
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller([row["html"] for row in sample]))
    kept = pages.drop("text", "n_chars")
    names = [name for name in kept.columns if name != "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = extract(shared.value, batch["html"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*names, "text", "n_chars"])

    schema = StructType([*kept.select(*names).schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())])
    return kept.mapInArrow(read, schema)
