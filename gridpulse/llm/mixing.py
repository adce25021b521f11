"""Mix sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from gridpulse.llm.frames import WORD, quoted, without

ADDED = ["size", "source_size", "target", "copies"]
#: Sources whose plan is sent to all tasks; beyond that, rows are shuffled by source.
MAX_SENT = 100_000
BINS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source, by capped water-filling.

    ``sizes`` has one row (``_source``, ``_source_size``) per source.  All
    sources together give ``share`` times their size, dealt by weight; a
    source stops at ``max_epochs`` times its own size and its excess is dealt
    to the others by weight.  In order of limit per weight, the sources that
    reach their limit come first, so running sums find the final level without
    repeating the redistribution.
    """
    in_order = Window.orderBy(F.col("_source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.select("*", weight.alias("_weight"), (F.col("_source_size") * float(max_epochs)).alias("_limit"))
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    level = limited.select(
        "*", (F.sum("_source_size").over(every) * float(share)).alias("_wanted"),
        F.sum("_weight").over(every).alias("_weights"),
        F.coalesce(F.sum("_limit").over(before), F.lit(0.0)).alias("_limit_before"),
        F.coalesce(F.sum("_weight").over(before), F.lit(0.0)).alias("_weight_before")) \
        .withColumn("_full", (F.col("_wanted") - F.col("_limit_before")) * F.col("_weight")
                    >= F.col("_limit") * (F.col("_weights") - F.col("_weight_before")))
    rest = F.col("_wanted") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(every)
    return level.select("_source", "_source_size", F.when(F.col("_full"), F.col("_limit"))
                        .otherwise(rest * F.col("_weight") / F.nullif(open_weight, F.lit(0.0))).alias("_target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], *, share: float, max_epochs: float,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17) -> DataFrame:
    """Say how many times the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source, in
    words) and ``copies``; columns of these names are replaced.  A source that
    owes 1.3 times its size gives every document once and 30 % of its words a
    second time.  Those come from the documents first in a seeded hash order,
    up to a threshold that meets the target within half a document.

    The threshold comes from sums over slices of the hash order, so a source
    with most of the rows is spread over many tasks.  With up to ``MAX_SENT`` sources, texts are not shuffled.
    ``weights`` go to the sources in code point order, null last, repeating.
    A null text has no words.  Rows with one id are taken alike.
    """
    text = F.col(quoted(text_col))
    sized = without(docs, [a for a in ADDED if a not in (id_col, text_col, source_col)]).select(
        "*", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        F.col(quoted(source_col)).alias("_from"), F.xxhash64(F.lit(seed), F.col(quoted(id_col))).alias("_draw"))

    by_slice = sized.groupBy(F.col("_from").alias("_source"), F.pmod(F.shiftright("_draw", 40), F.lit(BINS)).alias("_bin"))
    slices = by_slice.agg(F.sum("_size").alias("_slice_size"))
    targets = source_targets(slices.groupBy("_source").agg(F.sum("_slice_size").alias("_source_size")),
                             weights, share, max_epochs) \
        .withColumn("_epochs", F.coalesce(F.col("_target") / F.nullif(F.col("_source_size"), F.lit(0)), F.lit(0.0))) \
        .withColumn("_goal", (F.col("_epochs") - F.floor("_epochs")) * F.col("_source_size"))

    running = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    edges = slices.withColumn("_before", F.coalesce(F.sum("_slice_size").over(running), F.lit(0))) \
        .join(targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s") \
        .where((F.col("_before") <= F.col("_goal")) & (F.col("_before") + F.col("_slice_size") >= F.col("_goal"))) \
        .groupBy("_source").agg(F.max(F.struct("_bin", "_before", "_goal")).alias("_edge")) \
        .select("_source", "_edge.*")
    inside = Window.partitionBy("_source").orderBy("_draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = sized.select("_from", "_draw", "_size", F.pmod(F.shiftright("_draw", 40), F.lit(BINS)).alias("_b")) \
        .join(edges, F.col("_from").eqNullSafe(F.col("_source")) & (F.col("_b") == F.col("_bin"))) \
        .select("_source", "_bin", "_draw", "_size", "_before", "_goal", F.sum("_size").over(inside).alias("_run")) \
        .where(F.col("_before") + F.col("_run") - F.col("_size") / 2 <= F.col("_goal")) \
        .groupBy("_source").agg(F.max("_draw").alias("_last"))
    plan = targets.join(edges.select(F.col("_source").alias("_s"), "_bin"), F.col("_source").eqNullSafe(F.col("_s")), "left") \
        .drop("_s").join(last.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")

    place = F.pmod(F.shiftright("_draw", 40), F.lit(BINS))
    again = (F.col("_goal") > 0) & ((place < F.col("_bin")) | ((place == F.col("_bin")) & (F.col("_draw") <= F.col("_last"))))
    own = [F.col(quoted(c)) for c in docs.columns if c.lower() not in ADDED]
    if docs.select(quoted(source_col)).distinct().count() <= MAX_SENT:
        plan = F.broadcast(plan)
    return sized.join(plan, F.col("_from").eqNullSafe(F.col("_source"))).select(
        *own, F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.coalesce("_target", F.lit(0.0)).alias("target"),
        (F.floor("_epochs") + F.when(again, 1).otherwise(0)).cast("int").alias("copies"))
