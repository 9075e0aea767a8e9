"""Main text of web pages, chosen block by block by a recurrent network.

A page is read as its sequence of text blocks. Each block becomes a vector of its tag path (with the
words of class and id), its words and its form. A bidirectional LSTM reads the sequence, so that the
whole page bears on every block, and labels each block as main text or not.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_DIM, WORD_DIM, HIDDEN = 48, 12, 16
INPUTS = PATH_DIM + WORD_DIM + 5
DEEPEST = 64  # the innermost elements around a block that make up its path
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template title textarea svg head iframe object canvas".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Opening one of these ends an open element of the same group, as browsers do.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
# As in browsers, quotes delimit a value only right after "=", and an open tag, quote or comment runs to the page's
# end. Nothing is read twice, so the time is linear whatever the page holds.
ATTRS = r"""(?:[^=>]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+(?:>|\Z)"""
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)(?=[\s/>])" + ATTRS + r".*?(?:</(?P=raw)\s*+>|\Z)"
                    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*+)(?P<attrs>" + ATTRS + r")|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    """Text between two block-level tags: where it stands, what it says and how much of it is links."""

    path: tuple[str, ...]
    text: str = ""
    linked: int = 0
    parts: list[str] = field(default_factory=list)


def read_blocks(page: str | None) -> list[Block]:
    """The visible text blocks of a page in order, with character references decoded and white space joined."""
    page, blocks, at = page or "", [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()  # tags on the stack
    current, hidden, links = Block(()), 0, 0

    def leave_head() -> None:
        """End a head that is still open, as browsers do at the first text or tag that cannot stand in it."""
        nonlocal current, hidden
        if stack and stack[-1][0] == "head":
            opened[stack.pop()[0]] -= 1
            hidden -= 1
            current = close()

    def say(text: str) -> None:
        if hidden and text.strip():
            leave_head()
        if text and not hidden:
            if not current.path and text.strip():
                current.path = tuple(name for _, names in stack[-DEEPEST:] for name in names)
            current.parts.append(text)
            if links:
                current.linked += len(text)

    def close() -> Block:
        current.text = " ".join(html.unescape("".join(current.parts)).split())
        if current.text:
            blocks.append(current)
        return Block(())

    for match in MARKUP.finditer(page):
        say(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if match["end"] else 1)) if tag == "a" else links
            say(" " if tag == "br" else "")
            continue
        if match["end"]:
            if opened[tag]:
                while stack:
                    name, _ = stack.pop()
                    opened[name] -= 1
                    hidden -= name in UNSEEN
                    if name == tag:
                        break
        elif tag not in VOID:
            if tag not in IN_HEAD:
                leave_head()
            while stack and stack[-1][0] in CLOSES.get(tag, ()):
                opened[stack.pop()[0]] -= 1
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match["attrs"])).lower()
            stack.append((tag, (tag, *re.findall(r"[a-z]+", names))))
            opened[tag] += 1
            hidden += tag in UNSEEN
        links = 0
        current = close()
    say(page[at:])
    close()
    return blocks


@lru_cache(maxsize=200_000)
def hashed(word: str, dim: int) -> tuple[int, float]:
    code = zlib.crc32(word.encode("utf-8", "surrogatepass"))
    return code % dim, 1.0 if code & 0x10000 else -1.0


@lru_cache(maxsize=200_000)
def word_place(word: str) -> int:
    """Where a word counts: its hashed place, or WORD_DIM further on if its sign is negative."""
    place, sign = hashed(word, WORD_DIM)
    return place if sign > 0 else place + WORD_DIM


@lru_cache(maxsize=20_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of the hashed names on the path; the innermost count most."""
    out = np.zeros(PATH_DIM)
    for depth, name in enumerate(reversed(path)):
        for salt in ("1", "2"):
            place, sign = hashed(name + salt, PATH_DIM)
            out[place] += sign * max(0.4, 1 - 0.15 * depth)
    return out


def block_vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS))
    for row, block in zip(out, blocks):
        words, size = block.text.lower().split(" "), len(block.text)
        row[:PATH_DIM] = path_vector(block.path)
        counts = np.bincount(list(map(word_place, words)), minlength=2 * WORD_DIM)
        row[PATH_DIM:PATH_DIM + WORD_DIM] = (counts[:WORD_DIM] - counts[WORD_DIM:]) / max(10, 2.5 * len(words) ** 0.5)
        row[PATH_DIM + WORD_DIM:] = (np.log1p(len(words)) / 4, block.linked / max(size, 1), block.text[-1] in ".!?:\"'",
                                     block.text[0].isupper(), 1)
    return out


@dataclass
class BlockLabeller:
    """Weights of a bidirectional LSTM with one output per block."""

    weights: list[np.ndarray]  # per direction: inputs and state to the four gates; then the output layer

    def run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logits of a padded batch (pages x blocks x inputs), and what training needs if `keep`."""
        pages, steps, _ = x.shape
        states, trace = np.zeros((pages, steps, 2 * HIDDEN)), []
        for way in (0, 1):
            w, h, c = self.weights[way], np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
            given = x @ w[:INPUTS]
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                z = given[:, t] + h @ w[INPUTS:]
                gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
                i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
                g, on = np.tanh(z[:, 3 * HIDDEN:]), mask[:, t, None]
                new = on * (f * c + i * g)
                if keep:
                    trace.append((way, t, h, c, i, f, o, g, np.tanh(new)))
                h, c = on * (o * np.tanh(new)), new
                states[:, t, way * HIDDEN:(way + 1) * HIDDEN] = h
        logits = states @ self.weights[2][:-1] + self.weights[2][-1]
        return (logits, states, trace) if keep else logits

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        logits, states, trace = self.run(x, mask, keep=True)
        error = mask * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / mask.sum()
        grads = [np.zeros_like(w) for w in self.weights]
        grads[2] = np.append(np.einsum("pt,pts->s", error, states), error.sum())
        back_h, back_c, last = None, None, None
        for way, t, h, c, i, f, o, g, tc in reversed(trace):
            if way != last:
                back_h, back_c, last = np.zeros_like(h), np.zeros_like(c), way
            on, w = mask[:, t, None], self.weights[way]
            dh = on * (back_h + error[:, t, None] * self.weights[2][way * HIDDEN:(way + 1) * HIDDEN])
            dc = on * (back_c + dh * o * (1 - tc * tc))
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            grads[way][:INPUTS] += x[:, t].T @ dz
            grads[way][INPUTS:] += h.T @ dz
            back_h, back_c = dz @ w[INPUTS:].T, dc * f
        return grads

    def label(self, pages: list[list[Block]], cells: int = 20_000) -> list[np.ndarray]:
        """True for each block that belongs to the main text. Pages of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            batch = order[-max(1, cells // longest):]
            del order[-len(batch):]
            logits = self.run(*pad([block_vectors(pages[i]) for i in batch]))
            for row, i in zip(logits, batch):
                out[i] = row[:len(pages[i])] > 0
        return out


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), INPUTS))
    mask = np.zeros(x.shape[:2])
    for i, page in enumerate(pages):
        x[i, :len(page)], mask[i, :len(page)] = page, 1
    return x, mask


# Containers that pages use for their main text and for everything else: tag, then class or id.
MAIN = ["article", "main", "div content", "div post", "div entry content", "div article body", "section story", "div main text",
        "div post content", "article post", "div page content", "td content", "div"]
REST = {"menu": ["nav", "div menu", "ul nav", "div navigation", "div navbar", "div breadcrumbs", "nav main menu", "div tabs"],
        "head": ["header", "div header", "div masthead", "div top bar", "div site header", "div banner"],
        "foot": ["footer", "div footer", "div copyright", "div site footer", "div legal", "div bottom"],
        "side": ["aside", "div sidebar", "div related", "div widget", "aside sidebar", "div recommended", "div share", "div social"],
        "notice": ["div cookie notice", "div cookie banner", "div notice", "div alert", "div consent", "div popup", "div modal"],
        "advert": ["div ad", "div ads", "div advert", "div sponsored", "div promo", "aside ad", "div advertisement", "section ad"],
        "form": ["form", "form search", "div subscribe", "div newsletter", "form login", "div login", "form signup"],
        "talk": ["div comments", "section comments", "div comment", "ol comment list", "div reader comments", "div replies",
                 "div disqus thread", "section comments"]}
BEFORE, AFTER = ["menu", "head", "notice", "advert", "form"], ["foot", "side", "notice", "advert", "form", "talk", "menu"]


def practice_page(rng: np.random.Generator, words: list[str]) -> tuple[str, str]:
    """A page laid out at random around the given words, and the marker that its main text carries."""
    def say(n: int, mark: str = "") -> str:
        at = int(rng.integers(0, len(words)))
        return html.escape(mark + " ".join((words[at:] + words)[:n]).capitalize() + "." * int(rng.random() < 0.8))

    def wrap(kind: str, inner: str) -> str:
        tag, *names = kind.split(" ")
        attr = f' {rng.choice(["class", "id"])}="{rng.choice([" ", "-"]).join(names)}"' if names else ""
        return f"<{tag}{attr}>{inner}</{tag}>"

    def extra(kind: str) -> str:
        n = int(rng.integers(1, 7))
        if kind in ("menu", "foot", "side") and rng.random() < 0.7:
            inner = "<ul>" + "".join(f'<li><a href="#">{say(int(rng.integers(1, 4)))}</a></li>' for _ in range(n)) + "</ul>"
        elif kind == "form":
            inner = f"<label>{say(2)}</label><input><button>{say(1)}</button>"
        else:
            body = [say(int(rng.integers(3, 60 if kind == "talk" else 25))) for _ in range(n if kind == "talk" else 1)]
            inner = "".join(f"<p>{b}</p>" if rng.random() < 0.6 else f"<div>{b}</div>" for b in body)
        return wrap(str(rng.choice(REST[kind])), inner)

    body = [f"<h1>{say(int(rng.integers(2, 12)), MARK)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(rng.integers(1, 14))):
        text, kind = say(int(rng.choice([1, 3, 8, 20, 60, 120])), MARK), rng.random()
        body.append(f"<p>{text}</p>" if kind < 0.7 else f"<p><b>{text}<br>" if kind < 0.8 else f"<h2>{text}</h2>" if kind < 0.87
                    else f"<ul><li>{text}</li></ul>" if kind < 0.94 else f"<blockquote>{text}</blockquote>")
        if rng.random() < 0.06:
            body.append(extra(str(rng.choice(["advert", "side", "form"]))))
    if rng.random() < 0.2:
        body.append(extra("talk"))
    main = wrap(str(rng.choice(MAIN)), "".join(body))
    if rng.random() < 0.3:
        main = wrap(str(rng.choice(["div wrapper", "div container", "main", "div"])), main)
    before = "".join(extra(k) for k in BEFORE if rng.random() < 0.45)
    after = "".join(extra(k) for k in AFTER if rng.random() < 0.4)
    return f"<html><body>{before}{main}{after}</body></html>"


MARK = "⁣"  # an invisible character that marks main text in practice pages and is not shown to the network


def fit_labeller(pages: DataFrame, sample: int = 200, practice: int = 3000, rounds: int = 700, seed: int = 2) -> BlockLabeller:
    """Train on practice pages whose layout is drawn at random and whose words come from up to `sample` pages."""
    hashed_pages = pages.select("html", F.xxhash64("html").alias("_hash")).where("html IS NOT NULL")
    picked = hashed_pages.select("_hash").distinct().orderBy("_hash").limit(sample)
    rows = hashed_pages.join(F.broadcast(picked), "_hash", "left_semi").dropDuplicates(["_hash"]).collect()
    rows.sort(key=lambda r: r["_hash"])
    words = [w for r in rows for b in read_blocks(r["html"]) for w in b.text.split(" ")] or ["text"]
    rng = np.random.default_rng(seed)
    examples = []
    for _ in range(practice):
        blocks = read_blocks(practice_page(rng, words[(at := int(rng.integers(0, len(words)))):at + 400] or words))
        y = np.array([b.text.startswith(MARK) for b in blocks], dtype=float)
        for b in blocks:
            b.text = b.text.removeprefix(MARK) or "."
        examples.append((block_vectors(blocks), y))
    examples.sort(key=lambda e: len(e[1]))
    shape = (INPUTS + HIDDEN, 4 * HIDDEN)
    model = BlockLabeller([rng.normal(0, 0.15, shape), rng.normal(0, 0.15, shape), rng.normal(0, 0.3, 2 * HIDDEN + 1)])
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, rounds + 1):
        at = int(rng.integers(0, max(1, len(examples) - 48)))
        batch = examples[at:at + 48]
        x, mask = pad([e[0] for e in batch])
        y = np.zeros(mask.shape)
        for i, (_, labels) in enumerate(batch):
            y[i, :len(labels)] = labels
        for i, g in enumerate(model.gradients(x, mask, y)):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            rate = 0.01 * (1 - step / (rounds + 1)) + 0.0005
            model.weights[i] = model.weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Add `text`, the main text of each page, one line per block (column html).

    A null or empty page, or one without main text, gives an empty string. Other columns and repeated
    rows are kept; a column named `text` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 500):
                read = [read_blocks(page) for page in batch.iloc[start:start + 500]]
                texts += ["\n".join(b.text for b, main in zip(blocks, labels) if main)
                          for blocks, labels in zip(read, shared.value.label(read))]
            yield pd.Series(texts, dtype=object)

    return pages.drop("text").withColumn("text", extract("html"))
