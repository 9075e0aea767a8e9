"""Exact links between documents whose five-word shingles overlap by a given Jaccard similarity.

All shingles have one order: rare ones first, then frequent ones, each by hash. Two similar sets must
share something near the front of that order, so each document indexes only a prefix of its shingles:
single ones while they are rare, and pairs of shingles of the same class once they are frequent, for
which the prefix is extended. Documents that share enough of the index form a family, and the families
are then compared set by set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.llm.rows import releasing, rows_with_ids
from lexibayes.session import cut_lineage

SHINGLE = 5
FREQUENT = 32  # a shingle in more documents than this is frequent
MOST_CELLS = 29  # the map of frequent shingles has at most 2^29 bits, 64 MB
RANGE_SHINGLES = 4_000_000  # shingles counted together in one task
BLOCK_SETS = 1024  # sets of one family compared at a time


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles, A-Z in lower case.

    With fewer words the whole text is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A map of shingles in more than FREQUENT documents: packed bits, and the bits to drop from a hash to get its cell.

    A cell is marked if any of its shingles is frequent, so a few rare ones count as frequent too, the more
    of them the fuller the map. That is the same for all documents, and frequent shingles never count as rare.
    Each task sends, for every range of hashes that occurs, its shingles as differences of sorted 32-bit
    numbers. These are sent byte by byte, since their upper bytes are mostly zero and compress to nothing.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, int(np.ceil(np.log2(max(1, size / 6 / RANGE_SHINGLES)))))
    cells = min(max(bits + 3, int(np.ceil(np.log2(max(1, size / 12))))), max(MOST_CELLS, bits + 3))

    @releasing
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.concatenate([*map(shingle_set, batch["text"]), np.zeros(0, dtype=np.uint64)])
            keys.sort()
            keys >>= np.uint64(32 - bits)
            rows, at = [], 0
            while at < len(keys):
                part = keys[at] >> np.uint64(32)
                end = np.searchsorted(keys, (part + np.uint64(1)) << np.uint64(32))
                steps = np.diff(keys[at:end].astype(np.uint32), prepend=np.uint32(0))
                rows.append((int(part), steps.view(np.uint8).reshape(-1, 4).T.tobytes()))
                at = end
            yield pd.DataFrame(rows, columns=["part", "shingles"])

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        steps = (np.frombuffer(b, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0] for b in group["shingles"])
        found, n = np.unique(np.concatenate([np.cumsum(s, dtype=np.int64) for s in steps]), return_counts=True)
        marks = np.zeros(1 << (cells - bits), dtype=np.uint8)
        marks[found[n > FREQUENT] >> (32 - cells + bits)] = 1
        return pd.DataFrame({"part": [key[0]], "marks": [np.packbits(marks).tobytes()]})

    counted = (docs.select("text").mapInPandas(split, "part long, shingles binary").groupBy("part")
               .applyInPandas(count, "part long, marks binary").toPandas())
    table = np.zeros((1 << bits, 1 << (cells - bits - 3)), dtype=np.uint8)
    for part, marks in zip(counted["part"], counted["marks"]):
        table[part] = np.frombuffer(marks, dtype=np.uint8)
    return table.ravel(), 64 - cells


def index_entries(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single shingles and pairs of shingles by which a set is indexed, for a similarity of 0.8.

    A similar set lacks at most a fifth of these shingles, so one more than that in the prefix must
    match. A class of frequent shingles counts one less than it has in the prefix, as it takes two
    matches to share a pair. Classes get finer with the size of the set; sets near a boundary between
    sizes are indexed for both.
    """
    need = len(shingles) // 5 + 1
    rare = shingles[~frequent]
    if len(rare) >= need:
        return rare[:need], np.zeros(0, dtype=np.uint64)
    need, common, pairs, n = need - len(rare), shingles[frequent], [], len(shingles)
    for level in {(4 * n // 5).bit_length(), n.bit_length(), (-(-5 * n // 4)).bit_length()}:
        classes = (common >> np.uint64(7)) % np.uint64(max(1, (1 << level) // 8))
        order = np.argsort(classes, kind="stable")
        repeats = np.zeros(len(common), dtype=bool)  # not the first of its class
        repeats[order[1:]] = classes[order[1:]] == classes[order[:-1]]
        enough = int(np.searchsorted(np.cumsum(repeats), need)) + 1
        prefix, kind = common[:enough], classes[:enough]
        for c in np.unique(kind[repeats[:enough]]):
            one = prefix[kind == c]
            a, b = np.triu_indices(len(one), 1)
            pairs.append((one[a] * np.uint64(0xBF58476D1CE4E5B9) ^ one[b]) * np.uint64(2 * level + 1))
    return rare, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, dtype=np.uint64)


def index_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of its set, and its index entries."""
    keys, shift = frequent_shingles(docs)
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    @releasing
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = []
                for doc_id, text in zip(batch["doc_id"][start:start + 1000], batch["text"][start:start + 1000]):
                    s = shingle_set(text)
                    cell = s >> np.uint64(shift)
                    bit = np.uint8(128) >> (cell & np.uint64(7)).astype(np.uint8)
                    singles, pairs = index_entries(s, known[cell >> np.uint64(3)] & bit != 0)
                    mixed = (s ^ (s >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                    rows.append((doc_id, len(s), s.sum().astype(np.int64), np.bitwise_xor.reduce(mixed).astype(np.int64),
                                 (singles if len(s) else s).astype(np.int64), pairs.astype(np.int64)))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum", "xor", "singles", "pairs"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        index, "doc_id long, n_shingles long, sum long, xor long, singles array<long>, pairs array<long>")


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component (columns a, b).

    Every round hangs the neighbours of each id onto the smallest of them, so chains halve in length;
    it ends when nothing changes. Ids with many links are summed up before they are joined.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spread=False)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.union(least.select("a", F.col("m").alias("b"))).distinct(), spread=False)


def likely_links(entries: DataFrame) -> DataFrame:
    """Pairs of documents to compare: a, b (columns doc_id, n_shingles, singles, pairs).

    Rare shingles occur in few documents, whose pairs are counted: similar sets share at least
    4/9 (m + n) - ceil(4/5 max(m, n)) + 1 of them within their prefixes, unless the prefix runs into
    frequent shingles. Documents sharing a pair of frequent shingles are all tied to the first of them.
    """
    # Plain columns are dealt by entry before they are gathered, as partial lists of one item take more disk.
    rare = entries.select(F.explode("singles").alias("entry"), "doc_id", "n_shingles", (F.size("pairs") > 0).alias("open")).repartition("entry")
    rare = rare.groupBy("entry").agg(F.collect_list(F.struct("doc_id", "n_shingles", "open")).alias("ds")).where(F.size("ds") > 1)
    pairs = (rare.select("ds", F.explode("ds").alias("x"))
             .select("x", F.explode(F.filter("ds", lambda y: (y["doc_id"] > F.col("x.doc_id"))
                                             & (5 * F.least(y["n_shingles"], F.col("x.n_shingles"))
                                                >= 4 * F.greatest(y["n_shingles"], F.col("x.n_shingles"))))).alias("y")))
    least = (4 * (F.col("x.n_shingles") + F.col("y.n_shingles")) / 9
             - F.ceil(4 * F.greatest("x.n_shingles", "y.n_shingles") / 5) + 1)
    pairs = (pairs.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
             .agg(F.count("*").alias("shared"), F.first(least).alias("least"), F.first(F.col("x.open") | F.col("y.open")).alias("open"))
             .where("open OR shared >= least - 0.001").select("a", "b"))
    common = entries.select("doc_id", F.explode("pairs").alias("entry"))
    first = common.groupBy("entry").agg(F.min("doc_id").alias("a"))
    return pairs.union(common.join(first, "entry").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct())


def compare_sets(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that tie together all sets with a similarity of 0.8 or more, directly or through others."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    owner, column = owner[shared], number[column[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets], dtype=np.float64)
    linked = 100 * common.astype(np.float64) >= 80 * (size[:, None] + size[None, :] - common)
    links, new = [], np.ones(len(sets), dtype=bool)
    for i in range(len(sets)):
        if new[i]:
            new[i], reach = False, [i]
            while reach:
                found = np.flatnonzero(linked[reach].any(axis=0) & new)
                new[found], reach = False, found.tolist()
                links += [(int(ids[i]), int(ids[j])) for j in reach]
    return links


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least 0.8. A
    document without words is linked to none. Equal sets are compared as one, so many copies of a text
    cost no more than their rows; repeated rows are such copies. Rows without a doc_id get no component.
    """
    docs = docs.select("doc_id", "text")
    indexed = cut_lineage(index_documents(docs), spread=False)
    digest = ["n_shingles", "sum", "xor"]
    sets = indexed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = cut_lineage(sets.groupBy(*digest).agg(F.min("doc_id").alias("first")), spread=False)
    unique = sets.join(first.select(F.col("first").alias("doc_id"), *digest), ["doc_id", *digest], "left_semi").dropDuplicates(["doc_id", *digest])
    families = connected_groups(likely_links(unique))
    members = cut_lineage(families.union(families.select("component", "component").distinct()), spread=False)
    related = members.select(F.col("id").alias("doc_id"))
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*") / BLOCK_SETS)).cast("int")
    members = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each pair of blocks of a family is compared by one task.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.withColumn("other", other).select(
        F.col("id").alias("doc_id"), "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    texts = rows_with_ids(docs, related).dropDuplicates(["doc_id"]).join(members, "doc_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = compare_sets(group["doc_id"].to_numpy(), [shingle_set(t) for t in group["text"]])
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Texts travel rather than their shingles, which are larger and do not compress.
    links = texts.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
    groups = connected_groups(links)
    found = first.join(groups, F.col("first") == F.col("id"), "left").select(
        *digest, F.coalesce("component", "first").alias("component_id"))
    return indexed.join(found, digest, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
