"""Stored tables in a shared folder, kept without an external table format.

Two conventions, both built on plain Parquet and Spark's own commit protocol:

- A *snapshot table* is a folder of numbered versions `v000001`, `v000002`, ...; a
  version counts once Spark's `_SUCCESS` marker is written. A merge reads the newest
  committed version, combines it with new rows and commits the next version, so
  readers never see a half-written table and nothing is deleted.
- A *batch log* holds the output of streaming micro-batches as `batch-<id>/attempt-<uuid>`.
  A batch that already has a committed attempt is skipped, so replaying a batch
  after a restart adds nothing; readers take the first committed attempt per batch.
  Each batch writes only its own rows. Compaction stores all batches up to one as a
  single table `upto-<id>`, which readers take in their place. A log may keep its rows in
  folders by key hash, so that readers of a few keys open only the folders of those keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_PARTS = 64  # folders of a log kept by key; stored logs depend on it


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The path as Spark's file sources report it."""
    fs, hpath, _ = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


class SnapshotTable:
    """A table at `root` replaced by committing whole new versions.

    A version may hold several named parts (for example data plus bookkeeping) that
    are committed together: a version counts only when every part is complete.
    """

    def __init__(self, spark: SparkSession, root: str, parts: tuple[str, ...] = ("data",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    def versions(self) -> list[str]:
        return [v for v in _children(self.spark, self.root) if v.startswith("v")]

    def latest(self) -> str | None:
        done = [v for v in self.versions()
                if all(_committed(self.spark, f"{self.root}/{v}/{p}") for p in self.parts)]
        return f"{self.root}/{done[-1]}" if done else None

    def read(self, part: str | None = None, schema: str | None = None) -> DataFrame | None:
        path = self.latest()
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{path}/{part or self.parts[0]}")

    def commit(self, df: DataFrame | None = None, **parts: DataFrame) -> str:
        """Write the next version and return its path; a failed earlier attempt is skipped."""
        if df is not None:
            parts[self.parts[0]] = df
        if set(parts) != set(self.parts):
            raise ValueError(f"a version needs the parts {self.parts}")
        numbers = [int(v[1:]) for v in self.versions() if v[1:].isdigit()]
        path = f"{self.root}/v{(max(numbers) + 1 if numbers else 1):06d}"
        for name in self.parts:
            parts[name].write.mode("errorifexists").parquet(f"{path}/{name}")
        return path


class BatchLog:
    """Append-only output of streaming micro-batches, idempotent per batch id.

    With `keys`, the rows of a batch lie in folders `part=<n>` by the hash of these columns.
    """

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(KEY_PARTS)).cast("int")

    def parts_of(self, df: DataFrame) -> list[int]:
        """The parts that can hold the keys of these rows, at most KEY_PARTS numbers."""
        return sorted(row[0] for row in df.select(self._part()).distinct().collect())

    def _write(self, df: DataFrame, folder: str) -> None:
        path = f"{folder}/attempt-{uuid.uuid4().hex}"
        if self.keys:
            df.withColumn("part", self._part()).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        else:
            df.write.parquet(path)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:012d}"

    def _attempts(self, batch_dir: str) -> list[str]:
        return [f"{batch_dir}/{a}" for a in _children(self.spark, batch_dir)
                if _committed(self.spark, f"{batch_dir}/{a}")]

    def has(self, batch_id: int) -> bool:
        return bool(self._attempts(self._batch_dir(batch_id)))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch unless that batch was already committed."""
        if self.has(batch_id):
            return
        self._write(df, self._batch_dir(batch_id))

    def paths(self, before: int | None = None) -> list[str]:
        """What holds the rows of all batches, or of those below `before`: the newest compacted table
        and the committed attempt (the first one) of every later batch."""
        out, compacted = [], -1
        entries = [(kind, int(number)) for kind, number in (c.split("-", 1) for c in _children(self.spark, self.root))
                   if before is None or int(number) < before]
        for kind, number in sorted(entries, key=lambda e: (e[0] == "batch", -e[1] if e[0] == "upto" else e[1])):
            if compacted >= (0 if kind == "upto" else number):
                continue
            attempts = self._attempts(f"{self.root}/{kind}-{number:012d}")
            if attempts:
                out.append(attempts[0])
                compacted = number if kind == "upto" else compacted
        return out

    def committed(self) -> set[int]:
        """Ids of the batches whose rows are stored completely."""
        ids = [int(c.split("-", 1)[1]) for c in _children(self.spark, self.root) if c.startswith("batch-")]
        return {i for i in ids if self.has(i)}

    def compact(self, last: int, schema: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Store the batches up to `last` as one table, reduced to what readers need. A single batch is
        reduced already.

        `last` must be a batch that is stored completely, in all logs of its job. Batches after it stay as
        they are. Nothing is written if a compacted table holds all of them already.
        """
        if not self._attempts(f"{self.root}/upto-{last:012d}"):
            columns = [field.split()[0] for field in schema.split(",")]
            rows = self.read(schema, last + 1)
            rows = rows if len(self.paths(last + 1)) == 1 else reduce(rows)
            self._write(rows.select(*columns), f"{self.root}/upto-{last:012d}")

    def read(self, schema: str, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """All rows, those of the batches below `before`, or only those in some parts of a log kept by key."""
        paths = self.paths(before)
        if parts is not None:
            wanted = {f"part={part}" for part in parts}
            paths = [f"{path}/{name}" for path in paths for name in _children(self.spark, path) if name in wanted]
        return self.read_files(schema, paths)

    def read_files(self, schema: str, paths: list[str]) -> DataFrame:
        """Rows of some of the log's files or folders."""
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
