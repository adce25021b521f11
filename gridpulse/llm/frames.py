"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, functions as F

from gridpulse.config import new_run_dir

#: Bytes of text whose hashes or strings one group gets, about.
GROUP_BYTES = 8 << 20
#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, added: Iterable[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add, whatever their case."""
    taken = {name.lower() for name in added}
    return df.select(*[F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def fingerprint(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for the values of ``columns``."""
    return [F.xxhash64(*columns).alias("_key1"), F.xxhash64(F.lit(7919), *columns).alias("_key2")]


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The lineage ends there, so the loss of an executor costs one read, and
    rows that came from a shuffle can't change between two uses.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_groups(texts: DataFrame) -> int:
    """Number of groups that keeps each at about ``GROUP_BYTES`` of the column ``text``, however much there is."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(partitions(texts), -(-total // GROUP_BYTES))


def dealt(df: DataFrame, parts: int) -> GroupedData:
    """The groups of the column ``part``, dealt to as many tasks."""
    return df.repartition(parts, "part").groupBy("part")
