"""Alerts on cities that draw far more power than usual, kept up to date as windows close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions.timeutil import shift, to_micros
from gridpulse.sources.versions import Versions, exists
from gridpulse.streaming.windows import ClosedWindows, newest_reading, run_windows

#: Rows before a row whose mean is its city's usual power.
USUAL_ROWS = 60
#: A row is high if its power exceeds ``FACTOR`` times the usual power by more than ``MARGIN`` kW.
FACTOR, MARGIN = 2, 0.0001
BLOCKS = 8

#: Factors of ``USUAL_ROWS``, by which sums of ever more rows are made of each other.
STEPS = (4, 3, 5)

ALERT = "city_id long, raised_at timestamp, last timestamp, peak_power double, windows long"
RECENT = "city_id long, timewindow timestamp, power double, alert struct<raised_at:timestamp,peak_power:double,windows:long>"


def with_usual(rows: DataFrame) -> DataFrame:
    """Adds ``usual``, the mean power of the city's ``USUAL_ROWS`` rows before a row, or null if there are fewer, and ``age``.

    ``age`` is 1 for a city's newest row, ``USUAL_ROWS`` for the other rows among its newest ones, and greater for the rest.
    The sum of 60 rows is made of five sums of 12, these of three sums of 4, so that no row is added 60 times.
    """
    order = Window.partitionBy("city_id").orderBy("timewindow")
    total, width = F.lag("power", 1).over(order), 1
    rows = rows.withColumns({"usual": total, "age": F.when(F.lead("timewindow", 1).over(order).isNull(), 1)
                             .when(F.lead("timewindow", USUAL_ROWS).over(order).isNull(), USUAL_ROWS).otherwise(USUAL_ROWS + 1)})
    for step in STEPS:
        total = F.col("usual")
        for i in range(1, step):
            total = total + F.lag("usual", i * width).over(order)
        rows, width = rows.withColumn("usual", total), width * step
    return rows.withColumn("usual", F.col("usual") / width)


class AlertWriter:
    """Judges each micro-batch's closed windows and stores the alerts that they raise or prolong.

    An alert is a longest run of high rows, each one ``slide`` after the one before.  Between micro-batches each city keeps its newest rows
    and, with the last of them, the alert that this row belongs to.  Both are stored by batch, so a micro-batch can run again.
    """

    def __init__(self, spark: SparkSession, root: str, slide="1 second"):
        self.alerts, self.slide = f"{root}/alerts", to_micros(slide)
        self.recent = Versions(spark, f"{root}/recent", RECENT)

    def __call__(self, closed: ClosedWindows | DataFrame, batch_id: int) -> None:
        closed = closed.rows() if isinstance(closed, ClosedWindows) else closed
        carried = self.recent.before(batch_id, list(range(BLOCKS))).drop("block").withColumn("new", F.lit(False))
        rows = carried.unionByName(closed.withColumn("new", F.lit(True)), allowMissingColumns=True)
        judged = with_usual(rows)
        high = F.col("new") & (F.col("power") > FACTOR * F.col("usual") + MARGIN)
        # of the windows, only the high ones and each city's newest are kept, so memory doesn't grow with their number
        judged = judged.withColumn("high", F.coalesce(high, F.lit(False))).drop("usual").where(f"high or alert is not null or age <= {USUAL_ROWS}").persist()
        try:
            place = F.row_number().over(Window.partitionBy("city_id").orderBy("timewindow"))
            alerts = (judged.where("high or alert is not null")
                      .withColumn("run", F.unix_micros("timewindow") - place * self.slide)
                      .groupBy("city_id", "run").agg(
                          F.min(F.coalesce("alert.raised_at", "timewindow")).alias("raised_at"), F.max("timewindow").alias("last"),
                          F.max(F.coalesce("alert.peak_power", "power")).alias("peak_power"),
                          F.sum(F.coalesce("alert.windows", F.lit(1))).alias("windows"), F.bool_or("new").alias("changed")))
            (alerts.where("changed").drop("run", "changed").withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.alerts))
            now = alerts.select("city_id", F.col("last").alias("timewindow"), F.struct("raised_at", "peak_power", "windows").alias("alert"))
            newest = judged.where(F.col("age") <= USUAL_ROWS)
            last = newest.where("age = 1").select("city_id", "timewindow", "power").join(now, ["city_id", "timewindow"], "left")
            kept = newest.where("age > 1").select("city_id", "timewindow", "power").unionByName(last, allowMissingColumns=True)
            self.recent.write(kept.withColumn("block", F.pmod(F.hash("city_id"), F.lit(BLOCKS)).cast("long")), batch_id)
        finally:
            judged.unpersist()


def run_power_alerts(spark: SparkSession, messages: DataFrame, root: str, trigger: str | None = None):
    """Starts a query that watches the sliding sums of ``messages`` and keeps its alerts under ``root``."""
    return run_windows(spark, messages, root, AlertWriter(spark, root), trigger=trigger)


def read_alerts(spark: SparkSession, root: str, slide="1 second") -> DataFrame:
    """One row per alert; ``cleared_at`` is null while readings haven't gone past the alert's last window by one ``slide``."""
    rows = spark.read.schema(f"{ALERT}, batch_id long").parquet(f"{root}/alerts") if exists(spark, f"{root}/alerts") \
        else spark.createDataFrame([], f"{ALERT}, batch_id long")
    newest = rows.groupBy("city_id", "raised_at").agg(F.max_by(F.struct("last", "peak_power", "windows"), "batch_id").alias("a"))
    end = shift(F.col("a.last"), slide)
    return newest.select("city_id", "raised_at", F.when(end <= newest_reading(spark, root), end).alias("cleared_at"), "a.peak_power", "a.windows")
