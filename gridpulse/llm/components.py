"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.frames import materialise


def components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that it can reach.

    ``links`` has two long columns ``a`` and ``b``, in any order, repeats
    and self-links allowed.  Returns (``id``, ``component``) for the ids that have a
    link to another id.  Each round points the neighbours of an id at their
    smallest common neighbour, first upwards and then downwards, until only stars
    are left; a round moves one row per link, and a hub's links are spread over
    tasks by the join.
    """
    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialise(down.union(lowest).distinct(), "components")
