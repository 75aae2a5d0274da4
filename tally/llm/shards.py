"""Rendezvous (highest random weight) hashing of records over weighted shards.

Every shard draws a number from a record's key; the record goes to the shard with the best
draw.  A further shard only takes the records on which it wins, about one in
``shards + 1``, and no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tally.llm.common import map_arrow, stored, table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a key; a shard's share of the keys is its share of the weights.

    A null key is a key like any other.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("weights must be positive")
    def draw(shard: int, weight: float) -> Column:
        # Uniform in (0, 1) from 53 bits of the hash; -log(u) / weight is least with odds by weight.
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))
    draws = [draw(i, w) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0]).getField("shard")


def assign_shards(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Shard of every row of ``docs`` (doc_id, text), its slot there, and the shard with one more.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard, slot (0, 1, ... per shard,
    without gaps) and grown_shard, the shard once another of weight 1 is added.  Rows with
    equal or null ids land in one shard; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"))
    return with_slots(placed, len(weights))


def with_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``, which counts the rows of each shard from 0 without gaps.

    Rows are numbered within chunks of a shard; a chunk starts after all rows of the chunks
    before it.  Chunks are the partitions of the stored table, so a shard of any size is
    numbered in parallel and rows are not shuffled.
    """
    def number(batches):
        seen = [0] * shards
        for batch in batches:
            slot = []
            for s in batch.column("shard").to_pylist():
                slot.append(seen[s])
                seen[s] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slot, pa.int64())], names=[*batch.schema.names, "local"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema.fields) + ", local long"
    # The chunk is stored with the numbers, so a task that runs again cannot change them.
    chunks = stored(map_arrow(placed, number, schema).withColumn("chunk", F.spark_partition_id()), "shard-chunks")
    sizes = chunks.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (chunks.join(before, ["shard", "chunk"]).withColumn("slot", F.col("base") + F.col("local"))
            .drop("chunk", "base", "local"))


def document_shards(spark, tables_dir):
    """All documents over 24 equal shards."""
    placed = assign_shards(table(spark, tables_dir, "documents", "doc_id", "text"), [1.0] * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
