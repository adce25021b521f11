"""Remove lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.frames import fingerprint, quoted, without

ADDED = ["n_lines", "n_removed"]


def shared_lines(lines: DataFrame, min_sites: int, *, precision: int = 12, margin: float = 0.1) -> DataFrame:
    """Fingerprints of the lines that occur on ``min_sites`` sites or more.

    ``lines`` has one row (``_key1``, ``_key2``, ``_site``) per line and
    document.  HyperLogLog sketches, merged by aggregation, estimate on how many
    sites a line occurs.  Where the estimate lies within ``margin`` of the limit,
    the sites are counted exactly.
    """
    spread = lines.groupBy("_key1", "_key2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(precision))).alias("_sites")) \
        .where(F.col("_sites") >= min_sites * (1 - margin) - 0.5)
    clear = F.col("_sites") > min_sites * (1 + margin) + 0.5
    exact = lines.join(spread.where(~clear).select("_key1", "_key2"), ["_key1", "_key2"]) \
        .distinct().groupBy("_key1", "_key2").count().where(F.col("count") >= min_sites)
    return spread.where(clear).select("_key1", "_key2").union(exact.select("_key1", "_key2"))


def remove_shared_lines(docs: DataFrame, min_sites: int, *, text_col: str = "text",
                        site_col: str = "source") -> DataFrame:
    """Drop every line that occurs on ``min_sites`` different sites or more.

    Lines end at a line feed and are compared as they are, except for blanks at
    their ends.  Blank lines stay.  Adds ``n_lines`` and ``n_removed``; columns
    of these names are replaced.  A null text stays null with no lines.  A null
    site counts as one site.  What is removed depends on the text alone, so equal
    texts are handled once and repeated rows all stay.
    """
    text = F.col(quoted(text_col))
    keyed = without(docs, [a for a in ADDED if a not in (text_col, site_col)]).select(
        "*", *[k.alias(f"_text{i}") for i, k in enumerate(fingerprint(text))])
    line = F.btrim("_line", F.lit(" \t\r\f\v"))
    lines = keyed.select("_text0", "_text1", F.xxhash64(F.col(quoted(site_col))).alias("_site"),
                         F.posexplode(F.split(text, "\n")).alias("_at", "_line")) \
        .where(F.length(line) > 0).select("_text0", "_text1", "_site", "_at", *fingerprint(line))
    common = shared_lines(lines.select("_key1", "_key2", "_site"), min_sites)
    removed = lines.select("_text0", "_text1", "_at", "_key1", "_key2").join(common, ["_key1", "_key2"]) \
        .groupBy("_text0", "_text1").agg(F.collect_set("_at").alias("_gone"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    own = [F.when(F.col("_gone").isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(quoted(c))
           for c in docs.columns if c.lower() not in ADDED]
    return keyed.join(removed, ["_text0", "_text1"], "left").select(
        *own, F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"))
