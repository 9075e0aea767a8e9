"""The labelled corpus: a tree `corpus/<root>/<label>/<file>` scanned one row per file.

The raw scan has the columns of Spark's binary-file source (path, modification
time, length, bytes). Files can be listed twice, rewritten later, hidden or
nested; the functions here turn that scan into one row per current document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibayes.functions.text import as_text, line_array, path_segment
from lexibayes.session import cut_lineage
from lexibayes.sources.store import qualified

CORPUS_FILES_SCHEMA = "path string, modified_at timestamp, n_bytes bigint, content binary"

# Local trees are read without checksums: a file `.<name>.crc` in a corpus belongs to the system that it came from.
TREE_OPTIONS = {"recursiveFileLookup": "true", "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                "fs.file.impl.disable.cache": "true"}

# Most hashes of keys with several rows that are sent to every task; beyond it all rows are brought together by key.
MAX_BROADCAST_KEYS = 2_000_000

DOC_COLUMNS = ["doc_id", "label", "doc_name", "content", "modified_at", "n_bytes"]


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored scan of the corpus tree with an explicit schema (no inference)."""
    return spark.read.schema(CORPUS_FILES_SCHEMA).parquet(path)


def scan_tree(spark: SparkSession, *folders: str) -> DataFrame:
    """Scan directory trees of text files into the raw corpus-scan columns.

    A folder is the whole tree, named `corpus`, or one root of it such as `corpus/topics`. Paths are
    returned as `corpus/<root>/<label>/<file>` wherever the tree lies, so every job can read them.
    Names starting with `_` or `.` are skipped, of files and folders; files of zero bytes are documents too.
    Spark's file sources gather the names of all files on the driver. Here tasks list the files and read
    them one by one, and only those whose `content` is used.
    """
    scans = []
    for folder in folders:
        full = qualified(spark, folder).rstrip("/")
        name = full.rsplit("/", 1)[-1]
        prefix = "corpus" if name == "corpus" else f"corpus/{name}"
        scans.append(tree_files(spark, full, 2 if name == "corpus" else 1).select(
            F.concat(F.lit(prefix), "inner").alias("path"), "modified_at", "n_bytes", "content"))
    return reduce(DataFrame.union, scans)


def tree_files(spark: SparkSession, folder: str, levels: int) -> DataFrame:
    """Files under a folder: inner (the path within it, with a leading `/`), modified_at, n_bytes and content.

    The driver lists only the upper `levels` of folders; each folder below is listed by a task, through
    Arrow's file systems.
    """
    import pyarrow.fs as pafs

    scheme, _, rest = folder.partition(":")
    uri = f"{scheme}://{quote(rest if rest.startswith('//') else '//' + rest, safe='/')[2:]}" if rest else folder
    shown = lambda path: not any(part[:1] in ("_", ".") for part in path.split("/"))
    opened = []  # the file system and the folder's path in it, once for all files that a worker reads

    def listed(inner: str, recursive: bool) -> list[tuple[str, bool, int | None, int]]:
        files, base = pafs.FileSystem.from_uri(uri)
        infos = files.get_file_info(pafs.FileSelector(base + inner, recursive=recursive))
        return [(path, i.type == pafs.FileType.Directory, i.size, i.mtime_ns) for i in infos
                if shown(path := i.path[len(base):])]

    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for inner, recursive in zip(batch["inner"], batch["recursive"]):
                found = [(path, mtime // 1000, size) for path, is_dir, size, mtime in listed(inner, recursive) if not is_dir]
                yield pd.DataFrame(found, columns=["inner", "micros", "n_bytes"])

    def read(inner: str) -> bytes:
        if not opened:
            opened.extend(pafs.FileSystem.from_uri(uri))
        files, base = opened
        with files.open_input_stream(base + inner, compression=None) as file:
            return file.read()

    folders, lowest = [("", False)], [""]
    for level in range(levels):
        lowest = [path for above in lowest for path, is_dir, _, _ in listed(above, False) if is_dir]
        folders += [(path, level == levels - 1) for path in lowest]
    folders = spark.createDataFrame(folders, "inner string, recursive boolean").repartition(min(len(folders), 1000))
    found = folders.mapInPandas(list_folders, "inner string, micros bigint, n_bytes bigint")
    dealt = found.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))  # folders differ in size
    return dealt.select("inner", F.timestamp_micros("micros").alias("modified_at"), "n_bytes",
                        F.udf(read, "binary", useArrow=False)("inner").alias("content"))


def scan_tree_lines(spark: SparkSession, *roots: str) -> DataFrame:
    """Read directory trees of text files as lines: (path, doc_id, label, line).

    Spark's text source splits at CRLF, CR or LF and skips names starting with `_` or
    `.`; the file of each line comes from the scan's file metadata, whose path is
    percent-encoded, so it is decoded (keeping a literal `+`).
    """
    lines = spark.read.options(**TREE_OPTIONS).text(list(roots))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    keyed = doc_keys(lines.select(path.alias("path"), F.make_valid_utf8(F.col("value")).alias("line")))
    return keyed.select("path", "doc_id", "label", "line")


def is_hidden(name: str | Column) -> Column:
    """Marker and checksum files: names starting with `_` or `.`."""
    c = F.col(name) if isinstance(name, str) else name
    return c.startswith("_") | c.startswith(".")


def doc_keys(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add label (the parent directory), doc_name (the file name) and doc_id = label/doc_name.

    Rows whose label or name is empty are dropped; nothing else is filtered, so
    repeats, versions and hidden files stay.
    """
    label = path_segment(path_col, -2)
    name = path_segment(path_col, -1)
    return (
        files.withColumn("label", label)
        .withColumn("doc_name", name)
        .where((F.length("label") > 0) & (F.length("doc_name") > 0))
        .withColumn("doc_id", F.concat_ws("/", "label", "doc_name"))
    )


def latest_versions(df: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Keep the newest version (latest modified_at, then largest content) of each key.

    `carry` names the columns to keep from the winning row. Few keys have several rows, and only
    those are compared: all other rows are dealt over tasks by key, as a scan of few large files gives few
    tasks, but never sorted, so their contents are not held in memory or spilled.
    """
    order_cols = ["modified_at", "content"]
    columns = [*order_cols, *[c for c in carry if c not in order_cols]]
    best = F.max(F.struct(*columns)).alias("_best")
    newest = lambda rows: rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])

    place = F.xxhash64(*keys)
    shared = df.groupBy(place.alias("_place")).agg(F.count("*").alias("_n")).where("_n > 1").select("_place")
    shared = cut_lineage(shared, spread=False)
    n_shared = shared.count()
    if n_shared > MAX_BROADCAST_KEYS:
        return newest(df)
    single = df.select(*keys, *columns)
    if n_shared:
        single = single.join(F.broadcast(shared), place == F.col("_place"), "left_anti")
    single = single.repartition(*keys)
    return single.unionByName(newest(df.join(F.broadcast(shared), place == F.col("_place"), "left_semi"))) if n_shared else single


def corpus_scan(files: DataFrame, root: str = "topics", keep_hidden: bool = False) -> DataFrame:
    """One row per current file under `corpus/<root>/`, keyed by doc_id = label/doc_name.

    Hidden files are skipped unless asked for; zero-byte files stay. Of several rows
    with one doc_id the newest version wins.
    """
    rows = files.where(F.col("path").startswith(f"corpus/{root}/"))
    keyed = doc_keys(rows)
    if not keep_hidden:
        keyed = keyed.where(~is_hidden("doc_name"))
    current = latest_versions(keyed, ["doc_id"], ["n_bytes"])
    # Taken from the key, so that queries on labels and names alone read no contents.
    label, name = F.substring_index("doc_id", "/", 1), F.substring_index("doc_id", "/", -1)
    return current.withColumns({"label": label, "doc_name": name}).select(*DOC_COLUMNS)


def corpus_union(*corpora: tuple[str, DataFrame]) -> DataFrame:
    """Concatenate named corpora by column name, tagging each row with its input; duplicates are kept."""
    parts = [df.select(F.lit(name).alias("root"), "*") for name, df in corpora]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def corpus_line_scan(docs: DataFrame) -> DataFrame:
    """One row per line of every document, blank lines included, numbered from 1 in file order."""
    return docs.select(
        "doc_id",
        "label",
        F.posexplode(line_array(as_text("content"))).alias("_pos", "line"),
    ).select("doc_id", "label", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def shared_names(docs: DataFrame) -> DataFrame:
    """File names filed under two or more labels, with their sorted labels and whether all copies match."""
    return (
        docs.groupBy("doc_name")
        .agg(
            F.count_distinct("label").alias("n_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            (F.count_distinct(F.sha2("content", 256)) == 1).alias("same_content"),
        )
        .where(F.col("n_labels") >= 2)
        .select("doc_name", F.col("n_labels").cast("bigint"), "labels", "same_content")
    )
