"""Pack tokenized documents into fixed-length training sequences.

Few-document patterns of lengths that fill a sequence are enumerated, and non-negative least squares
finds how often each must occur to use up the corpus's length histogram. Documents are then packed
by these patterns, in groups of bounded size, and what is left over goes where it fits best.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.llm.rows import releasing
from lexibayes.session import cut_lineage

END = 0  # id that closes every document
GRAIN = 8  # tokens per histogram bin
GROUP_PIECES = 8192  # pieces packed together in one task
KEPT_WORDS = 300_000  # bounds of a task's memory of ids, about 100 MB together
KEPT_PARTS = 300_000


class WordTokenizer:
    """Token ids of texts by a word-level BPE tokenizer, with the ids of parts of words seen before kept.

    The tokenizer cuts texts at white space and by its own pattern into parts that it encodes one by
    one, each ending in a token marked `</w>`. So the ids of a part can be reused wherever it occurs.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.part = regex.compile(json.loads(config)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Put the ids of new words into `words`."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if len(self.parts) > KEPT_PARTS:
            self.parts.clear()
        split = {}
        for word in words:
            text = unicodedata.normalize("NFC", word.decode())
            if "<|" in text or "\u03a3" in text:  # special tokens, and a letter whose lower case depends on its place
                self.words[word] = self.ids(text).tobytes()
            else:
                split[word] = self.part.findall(text.lower())
        new = list(dict.fromkeys(p for parts in split.values() for p in parts if p not in self.parts))
        for start in range(0, len(new), 500):
            some = new[start:start + 500]
            ids = self.ids(" ".join(some))
            cuts = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(cuts) == len(some):
                raw = ids.tobytes()
                self.parts.update((p, raw[a:b]) for p, a, b in zip(some, [0, *cuts[:-1].tolist()], cuts.tolist()))
            else:
                self.parts.update((p, self.ids(p).tobytes()) for p in some)
        self.words.update((w, b"".join([self.parts[p] for p in parts])) for w, parts in split.items())

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        words, out = text.encode().split(), []
        for start in range(0, len(words), 50_000):
            some = words[start:start + 50_000]
            if any(w not in self.words for w in some):
                self._learn([w for w in dict.fromkeys(some) if w not in self.words])
                if any(w not in self.words for w in some):  # older words were dropped to make room
                    self._learn([w for w in dict.fromkeys(some) if w not in self.words])
            out.append(b"".join(map(self.words.__getitem__, some)))
        return b"".join(out)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, if wanted, ids.

    A document is its ids followed by the end id. Only documents longer than `capacity` are cut.
    A null text counts as empty and gives one piece with the end id alone.
    """
    config = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    @releasing
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(config.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield cut_some(tokenizer, batch["doc_id"][at:at + 1000], batch["text"][at:at + 1000])

    def cut_some(tokenizer: WordTokenizer, doc_ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for doc_id, text in zip(doc_ids, texts):
            raw = tokenizer.encode(text or "") + END.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                part = raw[at:at + 4 * capacity]
                row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                out.append((*row, np.frombuffer(part, dtype="<u4").astype(np.int32)) if keep_ids else row)
        frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])
        return frame.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def enumerate_patterns(bins: int) -> np.ndarray:
    """All ascending combinations of one to four bin numbers that add up to `bins`, padded with 0 in front."""
    found = [np.array([[0, 0, 0, bins]])]
    for a in range(bins // 4 + 1):
        for b in range(a, (bins - a) // 3 + 1):
            c = np.arange(max(b, 1), (bins - a - b) // 2 + 1)
            found.append(np.column_stack([np.full_like(c, a), np.full_like(c, b), c, bins - a - b - c]))
    return np.concatenate(found).astype(np.int32)


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, tolerance: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often each is needed: non-negative least squares by the active-set method.

    `histogram` counts documents per bin, from bin 1; entry 0 is unused.
    """
    target = histogram.astype(float) / max(histogram.sum(), 1)
    target[0] = 0
    chosen: list[int] = []
    repeats = np.zeros(0)

    def columns(rows: list[int]) -> np.ndarray:
        matrix = np.zeros((len(target), len(rows)))
        np.add.at(matrix, (patterns[rows].T, np.arange(len(rows))), 1.0)
        matrix[0] = 0
        return matrix

    matrix = columns([])
    for _ in range(4 * len(target)):
        left = target - matrix @ repeats
        left[0] = 0
        gain = left[patterns].sum(axis=1)
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] <= tolerance / len(target):
            break
        chosen.append(best)
        repeats = np.append(repeats, 0.0)
        matrix = columns(chosen)
        while True:
            free = np.linalg.lstsq(matrix, target, rcond=None)[0]
            if (free > 0).all():
                repeats = free
                break
            low = free <= 0
            step = np.min(repeats[low] / np.maximum(repeats[low] - free[low], 1e-300))
            repeats = repeats + step * (free - repeats)
            keep = ~(low & (repeats <= 1e-12))
            if keep.all():
                keep[np.flatnonzero(low)[np.argmin(repeats[low])]] = False
            chosen, repeats = [c for c, k in zip(chosen, keep) if k], repeats[keep]
            matrix = columns(chosen)
            if not chosen:
                break
    return patterns[chosen], repeats


class Stock:
    """Items kept by a length; bit masks find the nearest length that has any."""

    def __init__(self) -> None:
        self.items: dict[int, list[int]] = {}
        self.mask = 0

    def put(self, length: int, item: int) -> None:
        self.items.setdefault(length, []).append(item)
        self.mask |= 1 << length

    def take(self, length: int) -> int:
        row = self.items[length]
        item = row.pop()
        if not row:
            self.mask ^= 1 << length
        return item

    def longest(self, most: int) -> int:
        """The greatest length up to `most`, or -1."""
        return (self.mask & ((2 << most) - 1)).bit_length() - 1

    def shortest(self, least: int) -> int:
        """The smallest length from `least` on, or -1."""
        rest = self.mask >> least
        return least + (rest & -rest).bit_length() - 1 if rest else -1


def pack_lengths(lengths: np.ndarray, capacity: int, patterns: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.

    Patterns are filled as often as their share of the pieces says, rounded down: each place takes a
    piece of its bin and the last one the longest piece that still fits. The rest follows from long to
    short, each piece to the sequence whose free space it fits most closely.
    """
    stock, free = Stock(), Stock()
    for item in np.argsort(lengths, kind="stable"):
        stock.put(int(lengths[item]), int(item))
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened = 0
    for pattern, share in zip(patterns, shares):
        bins = sorted((int(b) for b in pattern if b), reverse=True)
        for _ in range(int(share * len(lengths))):
            room, parts = capacity, []
            for i, size in enumerate(bins):
                length = stock.longest(room if i == len(bins) - 1 else min(room, size * GRAIN))
                if length <= (size - 2) * GRAIN:
                    break
                parts.append(stock.take(length))
                room -= length
            if not parts:
                break
            at = 0
            for item in parts:
                sequence[item], offset[item] = opened, at
                at += int(lengths[item])
            if room:
                free.put(room, opened)
            opened += 1
    while (length := stock.longest(capacity)) > 0:
        item = stock.take(length)
        room = free.shortest(length)
        if room < 0:
            room, target = capacity, opened
            opened += 1
        else:
            target = free.take(room)
        sequence[item], offset[item] = target, capacity - room
        if room > length:
            free.put(room - length, target)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` tokens (column length).

    Pieces are dealt by hash into groups of bounded size that are packed independently by the
    same patterns; each group wastes at most its last sequences. Repeated rows are packed each.
    """
    stored = cut_lineage(pieces, spread=False)
    bins = -(-capacity // GRAIN)
    counts = stored.groupBy(F.ceil(F.col("length") / GRAIN).cast("int").alias("bin")).count().collect()
    histogram = np.zeros(bins + 1, dtype=np.int64)
    for row in counts:
        histogram[row["bin"]] = row["count"]
    patterns, repeats = fit_patterns(histogram, enumerate_patterns(bins))
    groups = max(1, round(int(histogram.sum()) / GROUP_PIECES))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity, patterns, repeats)
        return group.drop(columns="_group").assign(sequence_id=key[0] * (1 << 32) + sequence, offset=offset)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
    return (stored.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long"))
