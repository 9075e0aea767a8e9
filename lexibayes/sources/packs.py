"""Packed corpora: many small files compacted into one key-sorted dataset, bytes unchanged.

Parquet is the default container. SequenceFile (Text key, BytesWritable value) is
offered for interchange with Hadoop tools; it needs the RDD API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACK_SCHEMA = "key string, content binary"


def pack_corpus(docs: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write (key = doc_id, content) records sorted by key in byte order.

    The sort is a range-partitioned shuffle, so each output file holds one key range
    and the files in name order form one sorted sequence.
    """
    records = docs.select(F.col("doc_id").alias("key"), "content").orderBy("key")
    if fmt == "parquet":
        records.write.mode(mode).parquet(path)
    elif fmt == "sequence":
        records.rdd.map(lambda r: (r["key"], bytearray(r["content"] or b""))).saveAsSequenceFile(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'sequence'")


def read_pack(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a pack back as doc_id, label, doc_name, content; the key splits at its last `/`."""
    if fmt == "parquet":
        records = spark.read.schema(PACK_SCHEMA).parquet(path)
    elif fmt == "sequence":
        pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.BytesWritable")
        records = spark.createDataFrame(pairs.map(lambda kv: (kv[0], bytearray(kv[1]))), PACK_SCHEMA)
    else:
        raise ValueError("fmt must be 'parquet' or 'sequence'")
    return records.select(
        F.col("key").alias("doc_id"),
        F.expr("substr(key, 1, length(key) - locate('/', reverse(key)))").alias("label"),
        F.substring_index("key", "/", -1).alias("doc_name"),
        "content",
    )
