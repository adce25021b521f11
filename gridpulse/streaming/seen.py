"""Recognise redelivered messages by the offsets that a job has already handled.

Offsets of a topic partition are nearly dense, so ranges hold them in little space: one row for each
gap instead of one for each message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.timeutil import floor_div
from gridpulse.sources.versions import Versions

#: Offsets in a block of ranges, and in the cells by which messages find the ranges near them.
BLOCK, CELL = 1 << 20, 1 << 10
#: Offsets whose presence the bits of one number tell.
STRETCH = 64
RANGES = "topic string, partition int, first long, last long"


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of one topic partition and block that overlap or touch."""
    place = ["topic", "partition", "block"]
    earlier = Window.partitionBy(*place).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    marked = ranges.withColumn("_new", F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True)).cast("int"))
    so_far = Window.partitionBy(*place).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    return (marked.withColumn("_range", F.sum("_new").over(so_far)).groupBy(*place, "_range")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range"))


def one_of_each(messages: DataFrame, decode=lambda rows: rows) -> DataFrame:
    """One copy of each message, as ``decode`` makes them row by row.

    Messages are dealt by identity once, which spreads the decoding and brings copies together.
    """
    return decode(messages.repartition(*schemas.MESSAGE_ID)).dropDuplicates(schemas.MESSAGE_ID)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of messages as ranges within their blocks: one for a full stretch of 64, else one for each offset.

    A stretch is one number with a bit for each offset, so most offsets are brought together without sorting them.
    """
    offset, start = F.col("offset"), F.col("_stretch") * STRETCH
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(offset, F.lit(STRETCH)).cast("int"))
    stretches = (messages.groupBy("topic", "partition", floor_div(offset, BLOCK).alias("block"), floor_div(offset, STRETCH).alias("_stretch"))
                 .agg(F.bit_or(bit).alias("_bits")))
    there = F.filter(F.sequence(F.lit(0), F.lit(STRETCH - 1)), lambda i: F.getbit("_bits", i) == 1)
    single = F.transform(there, lambda i: F.struct((start + i).alias("first"), (start + i).alias("last")))
    whole = F.array(F.struct(start.alias("first"), (start + (STRETCH - 1)).alias("last")))
    return (stretches.select("topic", "partition", "block", F.explode(F.when(F.col("_bits") == -1, whole).otherwise(single)).alias("_r"))
            .select("topic", "partition", "_r.first", "_r.last", "block"))


class SeenOffsets:
    """The offsets that earlier batches of a job have handled.

    Nothing is ever forgotten, so a copy is recognised however late it comes, and a late message is never taken for one.
    A batch reads and writes only the blocks that its own offsets lie in.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = Versions(spark, path, RANGES)
        self.known: DataFrame | None = None

    def unseen(self, batch: DataFrame, batch_id: int, copies: bool = True) -> DataFrame:
        """The messages of a batch that no earlier batch had, one copy each.

        The batch is read more than once.  So best persist what ``one_of_each`` makes of it, and say that it has no ``copies``.
        Rows without a topic are no messages, and never taken for seen.
        """
        block = floor_div(F.col("offset"), BLOCK)
        blocks = [r[0] for r in batch.where(F.col("topic").isNotNull()).select(block.alias("block")).distinct().collect()]
        self.known = self.versions.before(batch_id, blocks)
        cell = floor_div(F.col("offset"), CELL)
        near = self.known.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first", "last",
                                 F.explode(F.sequence(floor_div(F.col("first"), CELL), floor_div(F.col("last"), CELL))).alias("_cell"))
        return (one_of_each(batch) if copies else batch).join(
            near, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (cell == F.col("_cell"))
            & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")

    def add(self, handled: DataFrame, batch_id: int) -> None:
        """Remember the messages of the batch that last asked; call this when all its results are written."""
        if self.versions.folders:
            self.versions.write(merge_ranges(self.known.unionByName(offset_ranges(handled))), batch_id)
