"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

The characters of many words lie in one flat array of symbols. Every round finds the best pair of each
word, the leftmost of equally good ones, and merges all of these at once; words without a pair left are
dropped from the array. Words meet no other words, so this gives the pieces that merging one pair after
the other gives. Models are the `.model` files of the sentencepiece library, trained elsewhere.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
NONE, GONE = -1, -2
LONG = 512  # symbols of a word from which pairs are merged one by one, as a round would serve that word alone
CUT = 32  # characters of a word from which it is cut where it can be
KEPT_WORDS = 300_000  # words whose ids a task remembers

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Pieces, their ranks and the pairs that merge into them, read from a model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" ﬁ\t  ") != f"{SPACE}{SPACE}ﬁ\t{SPACE}{SPACE}":
            raise ValueError("only models that keep white space and do not normalise characters are supported")
        ids = range(library.vocab_size())
        self.end, self.unknown = library.eos_id(), library.unk_id()
        names = [library.id_to_piece(i) for i in ids]
        self.byte_ids = np.full(256, self.unknown, dtype=np.int32)
        self.spelled = [b""] * len(names)  # what each id adds to a decoded text
        words: dict[str, int] = {}
        for i, name in enumerate(names):
            if library.is_byte(i):
                self.byte_ids[int(name[3:5], 16)], self.spelled[i] = i, bytes([int(name[3:5], 16)])
            elif i == self.unknown:
                self.spelled[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                words[name], self.spelled[i] = i, name.replace(SPACE, " ").encode()
        self.n_pieces, symbols = len(names), dict(words)
        for name in words:
            for char in name:
                symbols.setdefault(char, len(names) + len(symbols) - len(words))
        # Equal scores are equal ranks, between which the place decides.
        _, ranks = np.unique([-library.get_score(i) for i in ids], return_inverse=True)
        self.ranks = np.append(ranks, np.iinfo(np.int32).max).astype(np.int64)  # the last one is that of NONE
        self.char_symbols = np.full(0x110000, NONE, dtype=np.int32)
        for name, i in symbols.items():
            if len(name) == 1:
                self.char_symbols[ord(name)] = i
        pairs = {(symbols[a] << 32) | symbols[b]: i for name, i in words.items() for cut in range(1, len(name))
                 if (a := name[:cut]) in symbols and (b := name[cut:]) in symbols}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)
        self.beside = np.unique([(ord(a) << 32) | ord(b) for name in words for a, b in zip(name, name[1:])])
        # Texts are cut into words where no piece can lie across.
        apart = all("\n" not in name and SPACE not in name.lstrip(SPACE) for name in words if len(name) > 1)
        self.word = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+" if apart else "(?s).+")

    @cached_property
    def pair_table(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours make, or NONE."""
        key = (left.astype(np.int64) << 32) | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, its pairs kept in a heap."""
        row, table, ranks = symbols.tolist(), self.pair_table, self.ranks
        before, after = list(range(-1, len(row) - 1)), [*range(1, len(row)), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (piece := table.get((row[a] << 32) | row[b])) is not None:
                heapq.heappush(heap, (int(ranks[piece]), a, row[a], row[b], piece))

        for a in range(len(row) - 1):
            offer(a, a + 1)
        while heap:
            _, a, left, right, piece = heapq.heappop(heap)
            b = after[a]
            if row[a] != left or b < 0 or row[b] != right:
                continue  # one of the two has been merged since
            row[a], row[b], after[a] = piece, GONE, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return np.array(row, dtype=np.int32)

    def merge_rounds(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Merge until no pair remains; places that were merged into an earlier one are GONE.

        `first` marks the first symbol of each word.
        """
        out = symbols.copy()
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(symbols))
        for at, size in zip(starts[sizes > LONG].tolist(), sizes[sizes > LONG].tolist()):
            out[at:at + size] = self.merge_long(symbols[at:at + size])
        place = np.flatnonzero(np.repeat(sizes <= LONG, sizes))
        symbols, first = symbols[place], first[place]
        pair = np.append(self.merge_of(symbols[:-1], symbols[1:]), NONE) if len(place) else place
        pair[:-1][first[1:]] = NONE
        while len(place):
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat((self.ranks[pair] << 32) | np.arange(len(pair)), starts)
            live = (best >> 32) < self.ranks[NONE]
            at = best[live] & 0xFFFFFFFF
            symbols[at] = pair[at]
            out[place[at]], out[place[at + 1]] = symbols[at], GONE
            keep = np.repeat(live, np.diff(starts, append=len(place)))
            keep[at + 1] = False
            new = np.cumsum(keep)[at] - 1  # where the merged symbols move to
            place, symbols, first, pair = place[keep], symbols[keep], first[keep], pair[keep]
            if len(place):
                for left in (new, new[~first[new]] - 1):
                    right = np.minimum(left + 1, len(place) - 1)
                    pair[left] = np.where((right > left) & ~first[right], self.merge_of(symbols[left], symbols[right]), NONE)
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        if not len(codes):
            return [b""] * len(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        first = np.zeros(len(codes), dtype=bool)
        first[0] = first[ends[:-1]] = True
        # Long words, as in languages without spaces, are cut between characters that no piece holds side by side.
        within = np.flatnonzero(np.repeat(sizes > CUT, sizes) & ~first)
        first[within] = ~np.isin((codes[within - 1] << 32) | codes[within], self.beside)
        symbols = self.merge_rounds(self.char_symbols[codes], first)
        # Characters outside the vocabulary are written as the ids of their bytes.
        foreign = (symbols == NONE) | (symbols >= self.n_pieces)
        width = np.where(symbols == GONE, 0, 1)
        width[foreign] = 1 + (codes[foreign] > 0x7F) + (codes[foreign] > 0x7FF) + (codes[foreign] > 0xFFFF)
        ids = np.repeat(symbols, width)
        if foreign.any():
            spelled = codes[foreign].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            ids[np.repeat(foreign, width)] = self.byte_ids[np.frombuffer(spelled, dtype=np.uint8)]
        raw, cuts = ids.astype(np.int32).tobytes(), (4 * np.cumsum(width)[ends - 1]).tolist()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str | None], known: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """The ids of each text and the end id. `known` remembers words from call to call."""
        known = {} if known is None else known
        if len(known) > KEPT_WORDS:
            known.clear()
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(known))
        known.update(zip(new, self.encode_words(new)))
        end = np.int32(self.end).tobytes()
        return [np.frombuffer(b"".join([*map(known.__getitem__, words), end]), dtype=np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. Bytes that are not valid UTF-8 give U+FFFD each; control ids give nothing."""
        parts = list(map(self.spelled.__getitem__, ids.tolist()))
        # No character crosses a control id, whose part is empty.
        runs = [parts] if all(parts[:-1]) else [run for _, group in groupby(parts, bool) if any(run := list(group))]
        text = "".join(b"".join(run).decode("utf-8", "each_byte") for run in runs)
        return text[1:] if text.startswith(" ") and self.starts_with_space(ids) else text

    def starts_with_space(self, ids: np.ndarray) -> bool:
        """True if the first piece starts with a space, which encoding has put before the text."""
        return next((i != self.unknown and i not in self.byte_ids for i in ids.tolist() if self.spelled[i]), False)


def encode_documents(docs: DataFrame, model: PieceModel, some: int = 500) -> DataFrame:
    """Add `ids`, the piece ids of the whole text with the end id last (column text).

    A null text counts as empty and gives the end id alone. Other columns and repeated rows are kept; a
    column named `ids` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            for at in range(0, len(texts), some):
                yield pd.Series(shared.value.encode(list(texts[at:at + some]), known), dtype=object)

    return docs.drop("ids").withColumn("ids", encode("text"))


def decode_documents(docs: DataFrame, model: PieceModel, some: int = 500) -> DataFrame:
    """Add `decoded`, the text of each row's `ids`; null ids give an empty text.

    Other columns and repeated rows are kept; a column named `decoded` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            for at in range(0, len(rows), some):
                yield pd.Series(["" if ids is None else shared.value.decode(ids) for ids in rows[at:at + some]], dtype=object)

    return docs.drop("decoded").withColumn("decoded", decode("ids"))
