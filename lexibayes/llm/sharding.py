"""Sharding through a fixed number of virtual slots and a versioned slot-to-shard map.

Records are hashed into slots once and for all. What moves when shards fill unevenly or their
number changes is the small map from slots to shards, so a new version of it moves few records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibayes.sources.store import SnapshotTable

SLOTS = 4096


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for the record's end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def with_virtual_slot(docs: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """Add `virtual_slot`, which depends on the key columns alone."""
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def slot_totals(records: DataFrame) -> DataFrame:
    """Rows and bytes of every used slot, from columns virtual_slot and size."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))


def edit_slot_map(totals: DataFrame, shards: int, current: DataFrame | None = None,
                  slack: float = 0.01) -> DataFrame:
    """The next version of the map (version, virtual_slot, shard), with near-equal bytes per shard.

    A slot stays where the current map has it while its shard holds at most an even share of the
    bytes plus `slack`. Slots beyond that, new ones and those of dropped shards go one by one,
    largest first, to the shard that is lightest at that time. Without a current map all slots
    are dealt that way. The work is on one row per slot, whatever the size of the corpus.
    """
    even = F.sum("n_bytes").over(Window.partitionBy()) / shards
    known = totals.withColumn("even", even)
    if current is None:
        known = known.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        known = known.join(current, "virtual_slot", "left")
    filled = F.sum("n_bytes").over(Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "virtual_slot"))
    known = known.withColumn("stays", F.coalesce((F.col("shard") < shards) & (filled <= F.col("even") * (1 + slack)),
                                                 F.lit(False)))
    gathered = known.agg(
        F.max("version").alias("version"),
        F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "shard", "n_bytes"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("n_bytes", "virtual_slot"))), asc=False).alias("free"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda a, k: a + k["n_bytes"]))

    def deal(state: Column, item: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == lightest, x + item["n_bytes"]).otherwise(x)).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(item["virtual_slot"].alias("virtual_slot"), lightest.alias("shard")))).alias("dealt"))

    start = F.struct(F.col("loads"), F.expr("CAST(array() AS array<struct<virtual_slot:int,shard:int>>)").alias("dealt"))
    kept = F.transform("kept", lambda k: F.struct(k["virtual_slot"].alias("virtual_slot"), k["shard"].alias("shard")))
    return (gathered.withColumn("loads", loads)
            .select((F.col("version") + 1).alias("version"),
                    F.explode(F.concat(kept, F.aggregate("free", start, deal)["dealt"])).alias("entry"))
            .select("version", "entry.virtual_slot", "entry.shard"))


def rebalance(totals: DataFrame, shards: int, folder: str) -> DataFrame:
    """Edit the map version stored last in `folder`, if there is one, store the next and return it as stored.

    All versions stay, so records can be placed by any of them.
    """
    table = SnapshotTable(totals.sparkSession, folder)
    table.commit(edit_slot_map(totals, shards, table.read()))
    return table.read()


def place_records(records: DataFrame, totals: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add each record's `shard` and its `slot`, a gapless place from 0 within the shard.

    Places of a shard run through its virtual slots in turn, so only the rows of one virtual slot
    are ever sorted together. Repeated rows get a place each, and no records give none. Records take
    part by their virtual slot alone, so nulls elsewhere do not matter.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.join(slot_map, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (records.withColumn("_within", within).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("_start") + F.col("_within") - 1).drop("_start", "_within"))
