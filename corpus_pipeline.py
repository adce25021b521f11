"""From raw documents to balanced training shards.

Every stage takes the documents that the one before it kept and returns a table with
the same columns; the last adds each row's shard.

Null and empty texts resemble nothing and quote nothing.  They pass the first three stages; the mix takes them as
often as their source gives every document.  Repeated rows are judged alike and all stay, except that near duplicates
are told apart by id.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpulse.llm.decontamination import mark_leaks
from gridpulse.llm.frames import materialise
from gridpulse.llm.importance import resample
from gridpulse.llm.jaccard_join import near_duplicates
from gridpulse.llm.mixing import mix_sources
from gridpulse.llm.sharding import shard_by_bytes
from gridpulse.sources.tables import read_table

#: Columns that the stages work on.
USED = ["doc_id", "text", "source"]


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and the others in a struct, where no stage replaces one of the same name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in USED else F.col("_others").getField(c).alias(c) for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't resemble the texts labelled as good, or that hold words typical of toxic ones."""
    labels = read_table(spark, sf_dir, "labels")
    marked = resample(_apart(docs), labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1"))
    return _together(marked.where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeated = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    marked = mark_leaks(_apart(docs), read_table(spark, sf_dir, "benchmark"))
    return _together(marked.where(F.size("leaked_items") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; a repeated document has several rows."""
    mixed = mix_sources(_apart(docs), (5, 2, 1), share=1.5, max_epochs=2).where("copies > 0")
    return _together(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into 40 shards of near-equal bytes."""
    return shard_by_bytes(docs, 40)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing a table after each but the last."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
