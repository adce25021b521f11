"""Near-duplicate vectors by an exact metric range join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.components import components
from gridpulse.llm.frames import fingerprint, materialise

#: Rows that one comparison block holds at most, about.
BLOCK = 8192
DEALT = "cell int, block int, home boolean, id long, copies long, vector binary"
FOUND = "id long, links long, root long"


def _unit(vectors: list) -> np.ndarray:
    """Double-precision unit vectors; shorter ones are filled with zeros."""
    width = max(map(len, vectors))
    full = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        full[i, :len(v)] = v
    full /= np.abs(full).max(axis=1, keepdims=True)
    return full / np.sqrt((full * full).sum(axis=1, keepdims=True))


def _deal(pivots: np.ndarray, reach: float):
    """Send each vector to the cell of its nearest pivot, and to the earlier cells that it can have partners in.

    With distance ``reach`` or less to some vector of a cell, a vector lies at
    most that far beyond the plane halfway between the two pivots.
    """
    width = pivots.shape[1]
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _unit([*batch.vector, np.ones(width)])[:-1]
            near = unit[:, :width] @ pivots.T
            home = near.argmax(axis=1)
            beyond = near[np.arange(len(near)), home][:, None] - near
            row, cell = np.nonzero((beyond <= (reach + 1e-9) * apart[home]) & (np.arange(len(pivots)) < home[:, None]))
            row, cell = np.r_[np.arange(len(near)), row], np.r_[home, cell]
            packed = np.array([v.tobytes() for v in unit], dtype=object)
            for first in range(0, len(row), BLOCK):  # a vector can go to hundreds of cells, so the copies of a batch aren't sent at once
                r, c = row[first:first + BLOCK], cell[first:first + BLOCK]
                yield pd.DataFrame({"cell": c, "block": 0, "home": home[r] == c, "id": batch.id.values[r],
                                    "copies": batch.copies.values[r], "vector": packed[r]})
    return deal


def _compare(least: float):
    """Count the links of one pair of blocks and join linked rows into trees."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        width = max(map(len, rows.vector)) // 8
        x = np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in rows.vector)).reshape(-1, width)
        small, copies, block = x.astype(np.float32), rows.copies.values, rows.block.values
        left, right = np.nonzero(block == first)[0], np.nonzero(block == second)[0]
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for part in np.array_split(left, math.ceil(len(left) / 512) or 1):
            close = small[part] @ small[right].T >= least - 1e-4
            if not close.any():
                continue
            a, b = part[close.any(axis=1)], right[close.any(axis=0)]
            linked = x[a] @ x[b].T >= least
            if first == second:
                linked &= a[:, None] < b
            links[a] += linked @ copies[b]
            links[b] += copies[a] @ linked
            for i, with_i in zip(a, linked):
                joined = np.unique(root[np.r_[i, b[with_i]]])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        ids, hit = rows.id.values, np.nonzero(links)[0]
        return pd.DataFrame({"id": ids[hit], "links": links[hit], "root": ids[root[hit]]})
    return compare


def link_vectors(vectors: DataFrame, least: float = 0.95, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 max_pivots: int = 512) -> DataFrame:
    """Find for every vector how many others have a cosine of ``least`` or more, and its group.

    Returns one row per input row: the id, ``n_links``, ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (it is that smallest id).
    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing.  Shorter vectors are compared as if filled with zeros.

    Equal vectors are joined into one row with a count first.  A bounded random
    sample gives the pivots, at most ``max_pivots``.  Each pair of vectors within
    reach meets in exactly one cell, where one of them at least is at home.  The
    rows at home in a cell and its visitors are cut into blocks; each block of rows at
    home is compared with every other block, so no task holds more than two.
    """
    value = F.col(vector_col)
    usable = F.coalesce((F.size(value) > 0) & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v)
                                                      & (F.abs(v) < float("inf")))
                        & F.exists(value, lambda v: v != 0), F.lit(False))
    keyed = vectors.select(F.col(id_col).alias("_id"), F.when(usable, value).alias("_v")) \
        .select("*", *[F.when(F.col("_v").isNotNull(), k).alias(f"_v{i}") for i, k in enumerate(fingerprint(F.col("_v")))])
    distinct = materialise(keyed.where("_v is not null and _id is not null").groupBy("_v0", "_v1").agg(
        F.min("_id").alias("id"), F.count("*").alias("copies"), F.first("_v").alias("vector")), "vectors")
    count = distinct.count()
    picked = distinct.orderBy(F.xxhash64("id"), "id").limit(min(max_pivots, math.ceil(count / 2048) or 1)).collect()
    none = vectors.sparkSession.createDataFrame([], FOUND)
    found = none
    if picked:
        dealt = materialise(distinct.select("id", "copies", "vector").mapInPandas(
            _deal(_unit([r.vector for r in picked]), math.sqrt(2 - 2 * least)), DEALT), "vectors")
        blocks = dealt.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK).cast("int").alias("homes"),
                                           F.ceil(F.count_if(~F.col("home")) / BLOCK).cast("int").alias("visits")).where("homes > 0")
        draw = F.xxhash64("id")
        spread = dealt.drop("block").join(blocks, "cell").withColumn(
            "block", F.when(F.col("home"), F.pmod(draw, "homes")).otherwise(F.col("homes") + F.pmod(draw, "visits")).cast("int"))
        partners = F.col("homes") + F.when(F.col("home"), F.col("visits")).otherwise(0)
        paired = spread.withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
        found = materialise(paired.groupBy("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                            .applyInPandas(_compare(least), FOUND), "vectors")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "_g")
    result = distinct.select("_v0", "_v1", "id", "copies").join(linked, "id", "left") \
        .join(groups, F.col("id") == F.col("_g"), "left") \
        .select("_v0", "_v1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    return keyed.drop("_v").join(result, ["_v0", "_v1"], "left").select(
        F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "_id").alias("component_id")) \
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
