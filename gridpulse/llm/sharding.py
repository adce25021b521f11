"""Contiguous shards of near-equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridpulse.llm.frames import partitions, quoted, without

ADDED = ["size", "text_crc32", "shard", "slot"]


def _range_of(value: Column, bounds: list, low: int = 0) -> Column:
    """Index of the range that ``value`` falls in, as a binary search written out in comparisons."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return F.when(value > F.lit(bounds[middle]), _range_of(value, bounds[middle + 1:], low + middle + 1)) \
        .otherwise(_range_of(value, bounds[:middle], low))


def shard_by_bytes(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                   overhead: int = 16) -> DataFrame:
    """Cut ``docs``, in order of a numeric id, into ``shards`` runs of near-equal size.

    Adds ``size`` (UTF-8 bytes of the text plus ``overhead``), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); columns of
    these names are replaced.  The rows are dealt into ranges of the id.  Each
    range is summed on its own, the few range totals are accumulated, and a
    row's global prefix is its range's offset plus a running sum.  A row goes
    to the shard that holds the middle of its bytes, so shard sizes differ by
    one row at most.

    A null text counts as empty; null ids come first; rows with equal ids
    follow in order of checksum and size.  An empty table gives an empty result.
    """
    key, text = F.col(quoted(id_col)), F.col(quoted(text_col))
    count = min(1024, max(2, partitions(docs)))
    cuts = docs.agg(F.percentile_approx(key, [i / count for i in range(1, count)], 10 * count)).first()[0]
    bounds = sorted(set(cuts or []))

    measured = without(docs, [a for a in ADDED if a not in (id_col, text_col)]).select(
        "*", (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("_size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("_crc"),
        F.coalesce(_range_of(key, bounds), F.lit(0)).alias("_range"))

    totals = measured.groupBy("_range").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("_range", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                            F.sum("_bytes").over(every).alias("_total"))

    here = Window.partitionBy("_range").orderBy(key.asc_nulls_first(), "_crc", "_size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = measured.select("*", F.sum("_size").over(here).alias("_run"), F.count("*").over(here).alias("_nth")) \
        .join(offsets, "_range") \
        .withColumn("_place", F.col("_rows_before") + F.col("_nth") - 1) \
        .withColumn("_shard", F.expr(
            f"cast((2 * (_bytes_before + _run) - _size) * {int(shards)} div (2 * _total) as int)"))
    starts = placed.groupBy("_shard").agg(F.min("_place").alias("_start"))
    own = [F.col(quoted(c)) for c in docs.columns if c.lower() not in ADDED]
    return placed.join(starts, "_shard").select(
        *own, F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), F.col("_shard").alias("shard"),
        (F.col("_place") - F.col("_start")).alias("slot"))
