"""The dashboard's last-seen state, kept continuously from emitted windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.sources import window_store
from gridpulse.streaming.ingest import with_trigger


def city_state(window_rows: DataFrame) -> DataFrame:
    """Per city, its emitted row with the greatest window time (streaming
    aggregation; the state holds one row per city)."""
    return (window_rows.groupBy("city_id")
            .agg(F.max(F.struct("timewindow", "power")).alias("r"))
            .select("city_id", F.col("r.timewindow").alias("timewindow"), F.col("r.power").alias("power")))


def with_visibility(state: DataFrame) -> DataFrame:
    """Flags the cities whose newest row is in the newest window emitted overall."""
    newest = state.agg(F.max("timewindow")).scalar()
    return state.select("city_id", "timewindow", "power", (F.col("timewindow") == newest).alias("visible"))


class StateTableWriter:
    """Replaces the state table with the complete state after each batch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


def run_city_state(spark: SparkSession, by_time_table: str, root: str, trigger: str | None = None):
    """Follows the by-time table as a stream and keeps the per-city state under ``root``."""
    rows = (spark.readStream.schema(schemas.STORED_WINDOW).option("maxFilesPerTrigger", "1000")
            .parquet(f"{by_time_table}/{window_store.ROWS}").select("city_id", "timewindow", "power"))
    writer = (city_state(rows).writeStream.outputMode("complete").foreachBatch(StateTableWriter(f"{root}/state"))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = with_trigger(writer, trigger)
    return writer.start()
