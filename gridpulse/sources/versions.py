"""Tables whose rows a job replaces from batch to batch, or from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def empty(spark: SparkSession, columns: str) -> DataFrame:
    """A table without rows; Spark knows that it is empty, so nothing is shuffled to be joined with it."""
    fields = StructType.fromDDL(columns)
    return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


class Versions:
    """A table cut into blocks, of which every batch reads the state before it and writes the state after it.

    Two folders per block take turns, so the version that a batch starts from is never touched by that
    batch.  Running a batch again finds it unchanged, also after a stop in the middle of a write.  A batch opens only the
    blocks it names, so its cost depends on them and not on how much came before.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, columns
        self.folders: dict[int, int] = {}  # of each block that the batch read, the folder it was in

    def _read(self, folders: list[str]) -> DataFrame:
        schema = f"{self.columns}, batch_id long"
        return self.spark.read.schema(f"{schema}, block long, folder int").option("basePath", self.path).parquet(*folders) if folders \
            else empty(self.spark, f"{schema}, block long, folder int")

    def before(self, batch_id: int, blocks: list[int]) -> DataFrame:
        """The rows of ``blocks`` that earlier batches left."""
        name = lambda block, folder: f"{self.path}/block={block}/folder={folder}"
        there = [name(b, f) for b in blocks for f in (0, 1) if exists(self.spark, name(b, f))]
        newest = self._read(there).where(F.col("batch_id") < batch_id).groupBy("block") \
            .agg(F.max_by("folder", "batch_id").alias("folder")).collect() if there else []
        self.folders = {b: 1 for b in blocks} | {r.block: r.folder for r in newest}
        return self._read([name(r.block, r.folder) for r in newest]).drop("batch_id", "folder")

    def current(self) -> DataFrame:
        """All rows as the last batches left them."""
        if not exists(self.spark, self.path):
            return self._read([]).drop("batch_id", "folder")
        rows = self._read([self.path])
        newest = rows.groupBy("block").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(newest, ["block", "batch_id"], "left_semi").drop("batch_id", "folder")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows, which have a column ``block``, as the state after the batch that read them."""
        other = F.create_map(*[F.lit(x).cast(kind) for block, folder in self.folders.items() for x, kind in ((block, "long"), (1 - folder, "int"))])
        (rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "folder": other[F.col("block")]})
         .repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block", "folder").parquet(self.path))
