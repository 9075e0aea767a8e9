"""Session settings and the shared folder that jobs store their tables in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster deployment passes the same through spark-submit.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trials and tests, with its own checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("lexibayes")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    On a local master with no folder configured, a fresh temporary folder is set up
    (there the driver and the executors share one machine). On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/lexibayes/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, partitions: int | None = None, spread: bool = True):
    """Materialize a DataFrame that several later stages reuse, in the shared checkpoint folder.

    The stored copy survives lost executors and replaces the lineage, so later
    stages start from it instead of recomputing it. With `spread`, rows are first
    dealt over `partitions` tasks (default: the session's shuffle partitions),
    because reused documents often grow a lot downstream (they explode into
    terms); without it the existing partitioning, such as an aggregate's, is kept.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if not spread:
        return df.checkpoint(eager=True)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n).checkpoint(eager=True)


def store_rows(df, name: str):
    """Store rows that several later stages reuse as a Parquet table in a fresh folder, and read them back.

    For documents with their terms this takes far less space than `cut_lineage`, and later stages read
    only the columns that they use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
