"""Main text of web pages, by a recurrent labeller of text blocks.

A page is read as a sequence of blocks. Each block is a vector: hashed names on its tag
path, hashed words, and a few sizes. Two LSTMs pass over the sequence, one from each
end, so the label of a block depends on the whole page: a paragraph among comments is
judged unlike the same paragraph in the article.

No labelled pages are needed. The model learns once per session, on the driver, from
a fixed number of layouts composed of common page parts (see ``layout``), with the
words of the parts made up. Pages are then labelled where they are read.

Defined cases: a NULL or empty page has an empty text; repeated rows are read one by
one; unclosed elements and cut-off pages are read as far as they go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from menuscope.llm.html_blocks import Block, page_blocks
from menuscope.sources.tables import read_table

PATH_SIZE, WORD_SIZE, SIZES = 512, 64, 6
WIDTH = PATH_SIZE + WORD_SIZE + SIZES
HIDDEN = 16
LAYOUTS = 2_500
EPOCHS = 5
RATE = 0.01
_BLOCKS = 4_000  # in a batch, padding included, unless a page has more

# Elements that hold an article, and for the other parts of a page: their elements and usual words.
ARTICLE = ["article", "main", "div .post", "div .entry .content", "div .article .body", "section .story", "div .content", "div .text", "main article"]
PARTS = {
    "menu": (["nav", "ul .menu", "div .navbar", "div .nav", "div .breadcrumb", "div .navigation"], "home about contact news products blog"),
    "header": (["header", "div .header", "div .masthead", "div .top .bar", "div .logo"], "welcome site login sign"),
    "footer": (["footer", "div .footer", "div .copyright", "div .site .footer"], "copyright rights reserved privacy terms imprint"),
    "sidebar": (["aside", "div .sidebar", "div .widget", "div .related", "aside .sidebar", "div .popular"], "related popular recent more read also"),
    "notice": (["div .cookie .notice", "div .banner", "div .alert", "div .consent", "div .newsletter", "p .notice", "div .cookies", "div .popup", "div .notice"], "cookies accept subscribe newsletter consent we use this site"),
    "advert": (["div .ad", "div .ads", "div .advert", "div .sponsored", "div .promo", "div .advertisement", "section .ad"], "buy now offer sponsored free sale"),
    "form": (["form", "form .search", "div .login form", "form .signup", "form .contact"], "name email password submit search send"),
    "comments": (["div .comments", "section .comments", "ol .comment .list", "div .comment", "div .discussion", "div .replies", "ul .comments"], "reply says great thanks comment posted"),
}
INSIDE = ["advert", "notice", "sidebar", "form", "comments", "menu", "footer"]


def _words(rng: np.random.Generator, n: int, usual: str = "") -> str:
    """``n`` made-up words, about a third of them from ``usual``."""
    known = usual.split() or ["and"]
    made = rng.integers(0, 20**4, n)
    out = [known[i % len(known)] if i % 3 == 0 else np.base_repr(i, 20).lower() for i in made]
    return " ".join(out).capitalize() + ("." if n > 6 else "")


def layout(rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A made-up page: its blocks, and which of them are the article's."""
    blocks, main = [], []
    outer = ["html", "body", *str(rng.choice(["", "div", "div .page", "div .wrapper", "div .container", "main"])).split()]

    def part(kind: str, around: list[str]) -> None:
        hosts, usual = PARTS[kind]
        path = [*around, *str(rng.choice(hosts)).split()]
        long = kind in ("comments", "advert", "notice") or rng.random() < 0.3
        for _ in range(rng.integers(1, 8 if kind in ("menu", "comments", "sidebar") else 4)):
            leaf = {"menu": "ul li a", "form": str(rng.choice(["label", "button", "p", "select option"]))}.get(kind)
            leaf = str(rng.choice(["", "p", "div", "span", "ul li", "h3", "a", "li a"])) if leaf is None else leaf
            text = _words(rng, int(rng.integers(1, 60 if long else 6)), usual)
            blocks.append(Block((*path, *leaf.split()), text, float("a" in leaf.split())))
            main.append(False)

    for kind in ("menu", "header", "notice", "advert", "menu", "sidebar", "form"):
        if rng.random() < 0.4:
            part(kind, outer)
    if rng.random() < 0.97:
        path = [*outer, *str(rng.choice(ARTICLE)).split()]
        for i in range(rng.integers(1, 14)):
            if i == 0 and rng.random() < 0.7:
                leaf, n = str(rng.choice(["h1", "h1 .title", "header h1", "h2"])), rng.integers(1, 14)
            else:
                leaf = str(rng.choice(["p", "p b", "p", "p", "div", "", "h2", "ul li", "blockquote p", "table tr td", "pre", "figure figcaption"]))
                n = rng.integers(1, 12) if rng.random() < 0.25 else rng.integers(8, 150)
            blocks.append(Block((*path, *leaf.split()), _words(rng, int(n)), float(rng.random() < 0.05)))
            main.append(True)
            if rng.random() < 0.06:
                part(str(rng.choice(INSIDE)), path)
    for kind in ("comments", "sidebar", "form", "advert", "notice", "menu", "footer"):
        if rng.random() < 0.4:
            part(kind, outer)
    return blocks, main


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), WIDTH), dtype=np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        out[i, [crc32(name.encode()) % PATH_SIZE for name in path]] = 1
        words = text.lower().encode("utf-8", "replace").split()
        hashed = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE
        out[i, PATH_SIZE:-SIZES] = np.bincount(hashed, minlength=WORD_SIZE) / max(1, len(words))
        out[i, -SIZES:] = (
            np.log1p(len(words)) / 6,
            linked,
            text[-1:] in ".!?:",
            min(1.0, sum(map(text.count, ",.;")) / max(1, len(words))),
            i / len(blocks),
            1.0,
        )
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block. Sequences of a batch are padded
    at their end; for the backward pass each is reversed within its own length."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.1, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.05, (WIDTH, 4 * HIDDEN))
            self.weights[f"{way}_again"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states for ``x`` (page, step, input), and what learning needs of each step."""
        drive = x @ self.weights[f"{way}_in"]
        again, n = self.weights[f"{way}_again"], HIDDEN
        h = c = np.zeros((len(x), n), np.float32)
        states, steps = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(x.shape[1]):
            z = drive[:, t] + h @ again
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            keep, take, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, c = (h, c), keep * c + take * new
            h = show * np.tanh(c)
            states[:, t] = h
            steps.append((before, keep, take, show, new, c))
        return states, steps

    def _learn(self, way: str, x: np.ndarray, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by going back through the steps; ``slope`` is that of the states."""
        again = self.weights[f"{way}_again"]
        dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh, dc, d_again = np.zeros_like(slope[:, 0]), np.zeros_like(slope[:, 0]), np.zeros_like(again)
        for t in range(len(steps) - 1, -1, -1):
            (h, c_before), keep, take, show, new, c = steps[t]
            dh, bent = dh + slope[:, t], np.tanh(c)
            dc = dc + dh * show * (1 - bent**2)
            dz[:, t] = np.concatenate(
                [dc * c_before * keep * (1 - keep), dc * new * take * (1 - take), dh * bent * show * (1 - show), dc * take * (1 - new**2)], axis=1
            )
            d_again += h.T @ dz[:, t]
            dh, dc = dz[:, t] @ again.T, dc * keep
        return {f"{way}_in": np.tensordot(x, dz, axes=([0, 1], [0, 1])), f"{way}_again": d_again}

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded input, the index that turns each page round, and which steps are real."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((len(pages), sizes.max(), WIDTH), dtype=np.float32)
        for i, page in enumerate(pages):
            x[i, : len(page)] = page
        step = np.arange(x.shape[1])[None, :]
        real = step < sizes[:, None]
        return x, np.where(real, sizes[:, None] - 1 - step, step), real

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of each block to be main text."""
        x, turned, _ = self._batch(pages)
        row = np.arange(len(x))[:, None]
        ahead, back = self._run("forward", x)[0], self._run("backward", x[row, turned])[0][row, turned]
        found = _sigmoid(np.concatenate([ahead, back], axis=2) @ self.weights["out"] + self.weights["bias"])
        return [s[: len(p)] for s, p in zip(found, pages)]

    def fit(self, pages: list[np.ndarray], labels: list[list[bool]], epochs: int = EPOCHS, seed: int = 0) -> None:
        """Logistic loss over all blocks, by Adam."""
        rng, tick = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(pages)), len(pages) // 32):
                x, turned, real = self._batch([pages[i] for i in batch])
                wanted = np.zeros(real.shape, np.float32)
                wanted[real] = np.concatenate([labels[i] for i in batch])
                row = np.arange(len(x))[:, None]
                x_back = x[row, turned]
                (ahead, steps), (back, steps_back) = self._run("forward", x), self._run("backward", x_back)
                states = np.concatenate([ahead, back[row, turned]], axis=2)
                error = (_sigmoid(states @ self.weights["out"] + self.weights["bias"]) - wanted) * real / np.float32(real.sum())
                slope = error[:, :, None] * self.weights["out"]
                gradient = {"out": np.tensordot(error, states, axes=2), "bias": np.array([error.sum()])}
                gradient |= self._learn("forward", x, steps, slope[:, :, :HIDDEN])
                gradient |= self._learn("backward", x_back, steps_back, slope[:, :, HIDDEN:][row, turned])
                tick += 1
                for k, g in gradient.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= RATE * mean[k] / (1 - 0.9**tick) / (np.sqrt(square[k] / (1 - 0.999**tick)) + 1e-8)


@lru_cache(maxsize=1)
def trained_labeller(layouts: int = LAYOUTS, seed: int = 0) -> BlockLabeller:
    """The labeller, trained on first use in a process."""
    rng = np.random.default_rng(seed)
    pages = [p for p in (layout(rng) for _ in range(layouts)) if p[0]]
    model = BlockLabeller(seed)
    model.fit([block_vectors(blocks) for blocks, _ in pages], [main for _, main in pages])
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page: its article's blocks, one per line."""
    blocks = [page_blocks(html) for html in pages]
    texts = [""] * len(pages)
    # Pages of like length share a batch, so little is padded; a long page has its own.
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        n = next((n for n in range(1, len(order)) if (n + 1) * len(blocks[order[n]]) > _BLOCKS), len(order))
        group, order = order[:n], order[n:]
        for i, score in zip(group, model.scores([block_vectors(blocks[i]) for i in group])):
            texts[i] = "\n".join(b.text for b, s in zip(blocks[i], score) if s >= 0.5)
    return texts


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                texts = main_texts(part["html"].tolist(), model)
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, tables_dir, "pages"), trained_labeller())
