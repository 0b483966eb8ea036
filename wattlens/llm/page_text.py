"""The main text of web pages, from a graphical model over the tree of page elements.

Every block is either part of the article or not.  How it looks speaks for one or the
other, and so does what its parent is: articles hold article blocks, menus hold menus.
Messages passed from the leaves to the root and back give each block's probability with
the whole page taken into account; blocks more likely in the article than not are kept.

The weights come from labelled pages.  They are composed here, since the layouts of pages
are well known and pages marked by hand are rare: each is a random arrangement of the
usual parts, with the article's blocks marked.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlens.llm.batches import map_batches
from wattlens.llm.page_tree import CONTROLS, FEATURES, Block, chosen_text, parse_page

TRAINING_PAGES = 500
_PLAIN = FEATURES.index("tag plain")
_INSIDE = "in"  # a word only articles of labelled pages hold


@dataclass
class PageModel:
    """Log-odds of looks, and log potentials of (parent, child) states: 0 out, 1 in.

    Parents without a purpose of their own, such as columns and wrappers, have their own
    potentials: the second of the two tables.
    """

    looks: np.ndarray
    pairs: np.ndarray

    def marginals(self, blocks: list[Block]) -> list[float]:
        """The probability of each block to be in the article, by sum-product messages."""
        tables = np.exp(self.pairs).reshape(2, 4).tolist()
        looks = self.looks.tolist()
        # States are kept as the odds in/out; messages multiply them.
        own = [np.exp(min(30.0, max(-30.0, sum(looks[f] for f in _looks(block))))) for block in blocks]
        pairs = [tables[_is_plain(block)] for block in blocks]
        below, message = own[:], [1.0] * len(blocks)
        for n in range(len(blocks) - 1, 0, -1):
            odds, parent = below[n], blocks[n].parent
            if blocks[n].tag not in CONTROLS:  # these say nothing about what they stand in
                out_out, out_in, in_out, in_in = pairs[parent]
                message[n] = (in_out + in_in * odds) / (out_out + out_in * odds)
            below[parent] = _bounded(below[parent] * message[n])
        belief = below[:]
        for n in range(1, len(blocks)):
            out_out, out_in, in_out, in_in = pairs[blocks[n].parent]
            above = belief[blocks[n].parent] / message[n]
            belief[n] = _bounded(below[n] * (out_in + in_in * above) / (out_out + in_out * above))
        return [odds / (1 + odds) for odds in belief]


def _bounded(odds: float) -> float:
    return min(1e30, max(1e-30, odds))


def _looks(block: Block) -> list[int]:
    """Numbers of the features a block has."""
    bare = [len(FEATURES) - 3] if block.size and _is_plain(block) else []
    linked = [len(FEATURES) - 2] if block.linked * 2 > block.size else []
    return [*block.marks, *block.within, *bare, *linked, len(FEATURES) - 1]


def _is_plain(block: Block) -> bool:
    """Whether a block only arranges others: no mark but that of a plain element."""
    return block.marks in ([], [_PLAIN])


def labelled_page(rng: random.Random) -> str:
    """A made-up page of the usual parts; only its article's words begin with ``in``."""

    def words(kind: str, most: int = 30) -> str:
        return " ".join(f"{kind}{rng.randrange(999)}" for _ in range(rng.randint(1, most)))

    def links(count: int) -> str:
        return "".join(f'<li><a href="/x">{words("out", 2)}</a></li>' for _ in range(count))

    def anchors() -> str:
        return rng.choice(["<br>", " ", " | "]).join(f'<a href="/x">{words("out", 2)}</a>' for _ in range(rng.randint(2, 6)))

    def labelled(tag: str, names: list[str], inner: str) -> str:
        label = f' class="{rng.choice(names)}"' if rng.random() < 0.4 else ""
        return f"<{tag}{label}>{inner}</{tag}>"

    def part(names: str, tag: str = "div", kind: str = "out") -> str:
        inner = rng.choice([f"<p>{words(kind)}</p>", words(kind), f"<h3>{words(kind, 4)}</h3><ul>{links(3)}</ul>"])
        return f'<{tag} class="{rng.choice(names.split())}">{inner}</{tag}>'

    def comments() -> str:
        said = [f"<p>{words('out')}</p>" * rng.randint(1, 2) for _ in range(rng.randint(1, 5))]
        tag, inner = rng.choice([("ol", "li"), ("ul", "li"), ("div", "div"), ("div", "article"), ("div", "blockquote")])
        label = rng.choice(["", ' class="comment"', ' class="comment-body"', ' class="reply"'])
        listed = "".join(f"<{inner}{label}>{text}</{inner}>" for text in said)
        title = rng.choice(["", f"<h3>{words('out', 3)}</h3>"])
        outer = rng.choice(["div", "section"])
        name = rng.choice("comments comment-list replies discussion disqus_thread comments-area".split())
        return f'<{outer} {rng.choice(["class", "id"])}="{name}">{title}<{tag}>{listed}</{tag}></{outer}>'

    def wrapped(inner: str, most: int) -> str:
        for _ in range(rng.randint(0, most)):
            name = rng.choice(["", "", ' id="wrapper"', ' class="container"', ' class="row"', ' class="col-8"', ' class="inner"',
                               ' class="with-sidebar"', ' class="menu-open"'])
            inner = f"<div{name}>{inner}</div>"
        return inner

    adverts = "ad ads advert sponsored promo ad-slot"
    blocks = [rng.choice([f"<h1>{words(_INSIDE, 8)}</h1>", f"<header><h1>{words(_INSIDE, 8)}</h1></header>", ""])]
    for _ in range(rng.randint(1, 8)):
        blocks.append(rng.choice([
            f"<p>{words(_INSIDE)}</p>", f"<p>{words(_INSIDE)}", f"<p>{words(_INSIDE)} <a href='/y'>{words(_INSIDE, 2)}</a>",
            f"<h2>{words(_INSIDE, 5)}</h2>", f"<blockquote><p>{words(_INSIDE)}</p></blockquote>",
            f"<ul><li>{words(_INSIDE, 8)}</li><li>{words(_INSIDE, 8)}</li></ul>",
            f"<section><h2>{words(_INSIDE, 5)}</h2><p>{words(_INSIDE)}</p></section>",
            f"<figure><img src='x'><figcaption>{words(_INSIDE, 6)}</figcaption></figure>",
            f"<table><tr><td>{words(_INSIDE, 3)}</td><td>{words(_INSIDE, 3)}</td></tr></table>",
            f"<div>{words(_INSIDE)}</div>", f"<div><p>{words(_INSIDE)}</p></div>", f"<pre>{words(_INSIDE)}</pre>"]))
        if rng.random() < 0.15:
            blocks.append(rng.choice([part(adverts), part("related share social"), part("newsletter subscribe"),
                                      f"<button>{words('out', 2)}</button>" * rng.randint(1, 3)]))
    body = "".join(blocks) + (comments() if rng.random() < 0.2 else "")
    article = rng.choice([f"<article>{body}</article>", f"<main><article>{body}</article></main>", f"<main>{body}</main>",
                          f'<div class="{rng.choice(["content", "post", "entry", "article", "story"])}">{body}</div>',
                          f"<section>{body}</section>", f"<div>{body}</div>", f'<div class="col-8">{body}</div>', body,
                          f"<div>{words(_INSIDE)}<br><br>{words(_INSIDE)}</div>",
                          f"<table><tr><td>{anchors()}</td><td>{body}</td></tr></table>"])
    before = [labelled("nav", ["menu", "nav"], f"<ul>{links(rng.randint(2, 7))}</ul>"),
              labelled("header", ["header", "masthead"], rng.choice([words("out", 5), f"<h2>{words('out', 4)}</h2>"])),
              part("cookie notice consent popup"), part(adverts), part("breadcrumb menu", "div"), part("banner alert"),
              f"<div><ul>{links(rng.randint(2, 7))}</ul></div>", f"<div>{anchors()}</div>"]
    beside = [labelled("aside", ["sidebar", "related", "widget"], f"<h3>{words('out', 3)}</h3><p>{words('out')}</p>"),
              part("sidebar widget related"), part(adverts)]
    after = [labelled("footer", ["footer", "copyright"], rng.choice([words("out"), f"<p>{words('out')}</p>"])),
             comments(), part(adverts), part("related share tags", rng.choice(["div", "section"])),
             f"<form>{words('out', 5)}<p>{words('out', 4)}</p></form>", part("footer legal copyright")]
    top, side, bottom = ("".join(wrapped(p, 1) for p in parts if rng.random() < 0.4) for parts in (before, beside, after))
    middle = wrapped(rng.choice([wrapped(article, 2) + side, side + wrapped(article, 2)]), 2)
    return f"<html><body>{wrapped(top + middle + bottom, 2)}</body></html>"


class _Forest:
    """The blocks of many pages, worked on together, one depth after the other."""

    def __init__(self, pages: list[list[Block]]):
        starts = np.cumsum([0, *map(len, pages)])
        self.parent = np.concatenate([[b.parent + start if b.parent >= 0 else -1 for b in blocks]
                                      for start, blocks in zip(starts, pages)])
        blocks = [b for page in pages for b in page]
        self.looks = np.zeros((len(blocks), len(FEATURES)))
        for n, block in enumerate(blocks):
            self.looks[n, _looks(block)] = 1
        self.kind = np.array([_is_plain(b) for b in blocks], int)[self.parent]
        self.speaks = np.array([b.tag not in CONTROLS for b in blocks])
        depth = np.zeros(len(blocks), int)
        for n in np.flatnonzero(self.parent >= 0):  # parents come first
            depth[n] = depth[self.parent[n]] + 1
        self.levels = [np.flatnonzero(depth == d) for d in range(1, depth.max(initial=0) + 1)]

    def expected(self, model: PageModel, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each look, and each pair of states, is expected under ``model``;
        ``known`` adds to the log-odds of blocks whose state is given."""
        below = self.looks @ model.looks + known
        message, pairs = np.zeros(len(below)), model.pairs[self.kind]
        for level in reversed(self.levels):
            odds, pair = below[level], pairs[level]
            message[level] = self.speaks[level] * (np.logaddexp(pair[:, 1, 0], pair[:, 1, 1] + odds)
                                                   - np.logaddexp(pair[:, 0, 0], pair[:, 0, 1] + odds))
            np.add.at(below, self.parent[level], message[level])
        belief, met = below.copy(), np.zeros((2, 2, 2))
        for level in self.levels:
            above = belief[self.parent[level]] - message[level]
            joint = pairs[level] + above[:, None, None] * [[0], [1]] + below[level, None, None] * [[0, 1]]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            belief[level] = np.log(joint[:, :, 1].sum(axis=1) + 1e-30) - np.log(joint[:, :, 0].sum(axis=1) + 1e-30)
            np.add.at(met, self.kind[level], joint)
        return self.looks.T @ (1 / (1 + np.exp(-np.clip(belief, -50, 50)))), met


def train_pages(pages: list[str], steps: int = 150) -> PageModel:
    """Weights from pages whose article words begin with ``in``.

    A block with words of its own is in the article if they are; the state of any other is
    left open.  The weights are moved until looks and pairs of states are as frequent under
    the model as on the labelled pages: the most likely ones, by gradient steps.
    """
    trees = [parse_page(page) for page in pages]
    said = ["".join(text for _, text in block.pieces).strip() for blocks in trees for block in blocks]
    known = np.array([0.0 if not text else 30.0 if text.startswith(_INSIDE) else -30.0 for text in said])
    forest = _Forest(trees)
    weights = np.concatenate([np.zeros(len(FEATURES)), [0.5, -0.5, -0.5, 0.5] * 2])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        model = PageModel(weights[:-8], weights[-8:].reshape(2, 2, 2))
        seen, meant = (np.concatenate([looks, pairs.ravel()]) for looks, pairs in
                       (forest.expected(model, known), forest.expected(model, np.zeros_like(known))))
        slope = (seen - meant - 0.2 * weights) / len(pages)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return PageModel(weights[:-8], weights[-8:].reshape(2, 2, 2))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    rng = random.Random(7)
    return train_pages([labelled_page(rng) for _ in range(TRAINING_PAGES)])


def main_text(html: str | None, model: PageModel) -> str:
    """The article of one page; empty for a null, empty or article-less page."""
    blocks = parse_page(html or "")
    return chosen_text(blocks, [p > 0.5 for p in model.marginals(blocks)])


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``, from the whole page.

    Repeated rows are extracted each; columns other than ``page_id``, ``url`` and ``html``
    are ignored.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return map_batches(pages.select("page_id", "url", F.col("html").cast("string")), run,
                       f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
