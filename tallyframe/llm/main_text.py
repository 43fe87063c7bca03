"""The main text of web pages, without menus, adverts, notices, forms, comments and the like.

A page is a sequence of text blocks.  Each block is described by hashed words of its own and of the tags and
class names above it, and a bidirectional recurrent network reads the whole sequence before it labels any block,
so that a block is judged by its page.  Pages have no labels, so the network learns from pages that are laid
out here, in many designs, with text from a bounded sample of the given ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import load

SAMPLE = 2000
PATH, WORDS, HIDDEN = 256, 32, 24
HIDDEN_TAGS = {"script", "style", "template", "noscript", "svg", "iframe", "object"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open one of the same group, as authors leave out its end.
CLOSED_BY = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
BLOCK_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol section table ul".split())


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with the hashed words of all tags above it, their classes, ids and roles.

    The hashes are bits of a number, which every open tag takes over from the one above it and adds its own to.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, hashed names down to it, whether its text is hidden
        self.found: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self.open[-1][1] if self.open else 0))
        self.text = []

    def leave(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.text += [" "] if tag in ("br", "img") else []
            return
        self.end_block()
        ends = CLOSED_BY.get(tag, "").split() + ["p"] * (tag in BLOCK_ENDS_P)
        if self.open and self.open[-1][0] in ends:
            self.leave(len(self.open) - 1)
        if tag not in VOID:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            _, path, hidden = self.open[-1] if self.open else ("", 0, False)
            for name in (f"<{tag}>", *re.findall(r"[a-z]+", names.lower())):
                path |= 1 << crc32(name.encode()) % PATH
            self.open.append((tag, path, hidden or tag in HIDDEN_TAGS))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in INLINE | VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            at = max((i for i, (name, *_) in enumerate(self.open) if name == tag), default=None)
            self.end_block() if at is None else self.leave(at)

    def handle_data(self, data):
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


FEATURES = PATH + WORDS + 4


def described(blocks: list[tuple[str, int]], start: int = 0, stop: int | None = None) -> np.ndarray:
    """One vector for each block from ``start`` to ``stop``: hashed names above it, hashed words in it, its length and place."""
    part = blocks[start:stop]
    out = np.zeros((len(part), FEATURES), "float32")
    for i, (row, (text, path)) in enumerate(zip(out, part), start):
        row[:PATH] = np.unpackbits(np.frombuffer(path.to_bytes(PATH // 8, "little"), "uint8"), bitorder="little")
        words = text.lower().encode().split(b" ")
        row[PATH:PATH + WORDS] = np.bincount(np.fromiter(map(crc32, words), "int64", len(words)) % WORDS, minlength=WORDS) / len(words)
        row[-4:] = np.log1p(len(text)) / 6, text[-1] in ".!?", i / len(blocks), text.count(" ") < 3
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States of a long short-term memory after each step of ``x`` (step, page, feature), and what its slopes need."""
    h = c = np.zeros((x.shape[1], HIDDEN), "float32")
    states, kept = [], []
    for step in x:
        joined = np.hstack([step, h, np.ones((len(h), 1), "float32")])
        gates = joined @ weights
        i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g, before = np.tanh(gates[:, 3 * HIDDEN:]), c
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
        kept.append((joined, i, f, o, g, before, c))
    return np.array(states), kept


def lstm_states(driven: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The states alone, from what the inputs add to the gates and the weights of all else."""
    h = c = np.zeros((driven.shape[1], HIDDEN), "float32")
    states = np.zeros((*driven.shape[:2], HIDDEN), "float32")
    for step, out in zip(driven, states):
        gates = step + h @ weights[:-1] + weights[-1]
        i, f, o = np.split(sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        c = f * c + i * np.tanh(gates[:, 3 * HIDDEN:])
        h = out[:] = o * np.tanh(c)
    return states


def lstm_slopes(back: np.ndarray, kept: list, weights: np.ndarray) -> np.ndarray:
    """Slope of the loss in ``weights``, from its slopes in the states."""
    total, dh, dc = np.zeros_like(weights), 0.0, 0.0
    for from_out, (joined, i, f, o, g, before, c) in zip(back[::-1], kept[::-1]):
        dh, tanh = from_out + dh, np.tanh(c)
        dc = dc + dh * o * (1 - tanh ** 2)
        gates = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)])
        total += joined.T @ gates
        dh, dc = (gates @ weights.T)[:, -HIDDEN - 1:-1], dc * f
    return total


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (step, page, feature), and which steps they fill."""
    steps = max(map(len, pages))
    if len(pages) == 1:
        return pages[0][:, None], np.ones((steps, 1), bool)
    x, filled = np.zeros((steps, len(pages), pages[0].shape[1]), "float32"), np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        x[:len(page), i], filled[:len(page), i] = page, True
    return x, filled


def reversed_pages(x: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Each page's steps in reverse, its padding still last."""
    steps, lengths = np.arange(len(x))[:, None], filled.sum(0)[None]
    at = np.where(steps < lengths, lengths - 1 - steps, steps)
    return np.take_along_axis(x, at[..., None], 0)


@dataclass
class BlockLabeller:
    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray

    def states(self, x: np.ndarray, filled: np.ndarray):
        ahead, kept_a = lstm(x, self.forward)
        behind, kept_b = lstm(reversed_pages(x, filled), self.backward)
        both = np.concatenate([ahead, reversed_pages(behind, filled), np.ones((*filled.shape, 1), "float32")], 2)
        return both, kept_a, kept_b

    def driven(self, blocks: list[tuple[str, int]]) -> np.ndarray:
        """What the blocks of a page add to the gates of both directions; their vectors are made a few at a time."""
        weights = np.hstack([self.forward[:FEATURES], self.backward[:FEATURES]])
        parts = [described(blocks, at, at + 2048) @ weights for at in range(0, len(blocks), 2048)]
        return np.concatenate(parts) if parts else np.zeros((0, 8 * HIDDEN), "float32")

    def is_main(self, pages: list[list[tuple[str, int]]]) -> list[np.ndarray]:
        """For each page, given as its blocks, which of them are main text."""
        result: list = [None] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            count = max(1, min(256, 50_000 // len(pages[order[-1]])))
            part, order = order[-count:], order[:-count]
            x, filled = padded([self.driven(pages[i]) for i in part])
            half = 4 * HIDDEN
            score = lstm_states(x[..., :half], self.forward[FEATURES:]) @ self.out[:HIDDEN] + self.out[-1]
            behind = lstm_states(reversed_pages(x[..., half:], filled), self.backward[FEATURES:])
            score += reversed_pages(behind, filled) @ self.out[HIDDEN:-1]
            for column, i in enumerate(part):
                result[i] = score[:len(pages[i]), column] > 0
        return [np.zeros(0, bool) if r is None else r for r in result]


def train(pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 800, batch: int = 48, rate: float = 0.01) -> BlockLabeller:
    rng = np.random.default_rng(0)
    inputs = pages[0].shape[1] + HIDDEN + 1
    model = BlockLabeller(*(rng.normal(0, 0.15, (inputs, 4 * HIDDEN)).astype("float32") for _ in range(2)), np.zeros(2 * HIDDEN + 1, "float32"))
    weights = [model.forward, model.backward, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(pages), batch)
        x, filled = padded([pages[i] for i in picked])
        y, _ = padded([labels[i][:, None].astype("float32") for i in picked])
        both, kept_a, kept_b = model.states(x, filled)
        pull = (sigmoid(both @ model.out) - y[..., 0]) * filled / filled.sum()
        back = pull[..., None] * model.out
        slopes = [lstm_slopes(back[..., :HIDDEN], kept_a, model.forward),
                  lstm_slopes(reversed_pages(back[..., HIDDEN:-1], filled), kept_b, model.backward),
                  np.einsum("sp,sph->h", pull, both)]
        for w, m, v, g in zip(weights, first, second, slopes):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * min(1, 2 * (1 - step / steps)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


# Parts of a page as sites mark them: tag and names, "/" between alternatives.
MAIN = "article/main/div class=content/div class=post/div class=entry/div class=article/div id=main/section class=story/div class=text body/td class=content/div role=main"
OTHER = {
    "menu": "nav/div class=menu/ul class=nav/div role=navigation/div id=navbar/div class=breadcrumb",
    "header": "header/div class=header/div id=top banner/div class=masthead/div role=banner",
    "advert": "div class=ad/div class=ads/div class=advert/div class=sponsored/aside class=promo/div id=banner",
    "notice": "div class=cookie/div class=notice/div id=consent/div class=alert/div class=popup/div class=newsletter/div role=dialog",
    "sidebar": "aside/div class=sidebar/div id=sidebar/div class=widget/div class=related/div role=complementary",
    "form": "form/form class=search/form class=login/form class=subscribe",
    "comments": "section class=comments/div id=comments/div class=comment/ol class=commentlist/div class=replies/div id=disqus",
    "footer": "footer/div class=footer/div id=footer/div class=copyright/div role=contentinfo",
}

# What stands between a part and its blocks, whatever the part is.
WITHIN = "div/div/section/article/ul><li/ol><li/div class=inner/div class=row/div class=col/div class=body/div class=wrap/table><tr><td".split("/")


def laid_out(texts: list[str], rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page made of ``texts`` in a random design, and for each of its blocks whether it is main text."""
    def text(least: int, most: int) -> str:
        words = texts[rng.integers(len(texts))].split(" ")
        start = rng.integers(max(len(words) - most, 0) + 1)
        return " ".join(words[start:start + rng.integers(least, most + 1)]).replace("&", "&amp;").replace("<", "&lt;") or "-"

    def nesting(most: int) -> Callable[[str], str]:
        tags = [str(t) for t in rng.choice(WITHIN, rng.integers(1, most + 1))]
        before = "".join(f"<{t}>" for t in tags)
        after = "".join(f"</{name.split()[0]}>" for t in tags[::-1] for name in t.split("><")[::-1])
        return lambda inner: before + inner + after

    def part(kinds: str, blocks: list[str]) -> str:
        tag, _, names = str(rng.choice(kinds.split("/"))).partition(" ")
        attribute, _, value = names.partition("=")
        if rng.random() < 0.3:
            around = nesting(3)
            blocks = [around(b) for b in blocks]
        inner = nesting(4)("".join(blocks)) if rng.random() < 0.5 else "".join(blocks)
        return f'<{tag} {attribute}="{value}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"

    def other(kind: str) -> tuple[str, int]:
        if kind in ("menu", "footer", "form") and rng.random() < 0.8 or rng.random() < 0.2:
            n, tag = rng.integers(1, 7), "label" if kind == "form" else "li"
            return part(OTHER[kind], [f"<{tag}>{text(1, 3)}</{tag}>" for _ in range(n)]), n
        if rng.random() < 0.4:
            return part(OTHER[kind], [text(3, 30)]), 1
        n = rng.integers(1, 5)
        return part(OTHER[kind], [f"<p>{text(3, 50)}</p>" for _ in range(n)]), n

    main = [f"<h1>{text(2, 14)}</h1>"] * (rng.random() < 0.8)
    labels = [True] * len(main)
    for _ in range(rng.integers(1, 9)):
        shape = rng.random()
        tag = "p" if shape < 0.8 else str(rng.choice(["h2", "blockquote", "li", "pre", "div"]))
        main.append(f"<{tag}>{text(1, 60)}</{tag}>")
        labels.append(True)
        if rng.random() < 0.06:
            more, n = other(str(rng.choice(["advert", "sidebar", "form", "notice"])))
            main.append(more)
            labels += [False] * n
    page, before, after = part(MAIN, main), [], []
    for kind in OTHER:
        if rng.random() < 0.55:
            (after if kind in ("comments", "footer") or kind in ("sidebar", "advert", "form", "notice") and rng.random() < 0.5 else before).append(other(kind))
    title = rng.random() < 0.9
    page = "".join(h for h, _ in before) + page + "".join(h for h, _ in after)
    wrapped = page if rng.random() < 0.6 else part("div class=page/div id=wrapper/div class=container", [page])
    html = (f"<html><head><title>{text(2, 12)}</title></head>" if title else "<html>") + f"<body>{wrapped}</body></html>"
    return html, [False] * title + [False] * sum(n for _, n in before) + labels + [False] * sum(n for _, n in after)


def learn_blocks(pages: DataFrame, sample: int = SAMPLE) -> BlockLabeller:
    """A labeller trained on pages laid out with text from at most ``sample`` of ``pages``."""
    # The ids are chosen first, so that tasks send ids and not whole pages to be ranked.
    by_hash = [F.xxhash64("page_id"), "page_id"]
    chosen = pages.select(F.col("page_id").alias("_chosen")).distinct().orderBy(F.xxhash64("_chosen"), "_chosen").limit(sample)
    rows = (pages.join(F.broadcast(chosen), F.col("page_id").eqNullSafe(F.col("_chosen")), "left_semi").groupBy("page_id")
            .agg(F.min("html").alias("html")).where("html is not null").orderBy(*by_hash).select("html").collect())
    texts = [text for (html,) in rows for text, _ in Blocks(html).found] or ["no text"]
    rng = np.random.default_rng(0)
    made = [(Blocks(html).found, labels) for html, labels in (laid_out(texts, rng) for _ in range(3000))]
    made = [(blocks, labels) for blocks, labels in made if len(blocks) == len(labels)]
    return train([described(blocks) for blocks, _ in made], [np.array(labels) for _, labels in made])


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``): page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    one.  NULL and empty pages, and those without main text, give an empty text.
    """
    model = model or learn_blocks(pages)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pages = [Blocks(html or "").found for html in frame.pop("html")]
            main = model.is_main(pages)
            text = [" ".join(t for (t, _), yes in zip(blocks, keep) if yes) for blocks, keep in zip(pages, main)]
            yield frame.astype({"page_id": "Int64"}).assign(text=text, n_chars=[len(t) for t in text])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(load(spark, tables_dir, "pages"))
