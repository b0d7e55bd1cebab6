"""Contiguous shards of nearly equal bytes, cut from global prefix sums of document sizes.

Documents are range-partitioned by their order columns. Each partition adds up its own sizes; one small table of
partition totals turns these into global positions, and a document goes to the shard that its middle byte falls
into. No shard is further from the mean than its largest document at either end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

#: Shards of a written corpus, and the bytes that a document takes besides its text.
SHARDS, OVERHEAD = 40, 16


def _positions(batches):
    """Add the partition's number and the bytes and rows before each row within the partition."""
    part, before, row = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        size = batch.column("size").to_numpy()
        made = [np.full(len(size), part, "i8"), before + np.cumsum(size) - size, row + np.arange(len(size))]
        before, row = before + int(size.sum()), row + len(size)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made)],
                                         names=[*batch.schema.names, "part", "before", "row"])


def assign_shards(docs: DataFrame, shards: int, size: Column, order: list[str]) -> DataFrame:
    """(document struct, size, shard int, slot long): every row of ``docs``, in shards of nearly equal size.

    Shards follow the order columns (nulls first; rows equal in all of them in any order); slots count from 0 within
    a shard. A null size counts as 0. The whole row travels in ``document``, so its column names cannot clash.
    An empty table gives no rows; with few documents some shards stay empty.
    """
    keys = [F.col("document").getField(c) for c in order]
    packed = docs.select(F.struct("*").alias("document"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    ranged = packed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = T.StructType([*ranged.schema.fields, *(T.StructField(c, T.LongType()) for c in ("part", "before", "row"))])
    placed = cut_lineage(docs.sparkSession, ranged.mapInArrow(_positions, schema), "shard-positions")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = totals.select(  # one row per partition
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(Window.partitionBy()), F.lit(1)).alias("total"))
    middle = 2 * (F.col("bytes_before") + F.col("before")) + F.col("size")
    dealt = placed.join(F.broadcast(offsets), "part").select(
        "document", "size", (F.col("rows_before") + F.col("row")).alias("row"),
        F.least(F.lit(shards - 1), F.expr("cast({0} * {1} div (2 * total) as int)".format(
            "(2 * (bytes_before + before) + size)", shards))).alias("shard"))
    firsts = dealt.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return dealt.join(F.broadcast(firsts), "shard").select(
        "document", "size", "shard", (F.col("row") - F.col("first")).alias("slot"))


def text_bytes(text: str = "text") -> Column:
    """Bytes that a document takes in a shard: its text in UTF-8 and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text (null text: empty)."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, SHARDS, F.col("size"), ["doc_id", "text_crc32"]).select(
        "document.*", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
