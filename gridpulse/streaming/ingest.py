"""Continuous ingestion: decode messages, drop redelivered copies, and
append readings and rejects to tables, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.payload import decode_payloads
from gridpulse.streaming.seen import SeenOffsets, one_of_each
from gridpulse.sources.versions import exists


def classified(messages: DataFrame) -> DataFrame:
    """Messages with their decoding, row by row."""
    base = messages.select(*schemas.MESSAGE_ID, F.col("timestamp").alias("ts"), "value")
    decoded = decode_payloads(base, "value")
    return decoded.select(
        *schemas.MESSAGE_ID, "ts", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"),
        F.col("p_id").alias("city_id"), F.col("p_powerConsumptionDiff").alias("value"),
        *[F.col(f"p_{a}").alias(a) for a in schemas.ATTRIBUTES])


def _append(rows: DataFrame, batch_id: int, table: str) -> None:
    """Writes the batch's own folder of ``table``, so running a batch again replaces its rows."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def _once(messages: DataFrame, root: str, write, trigger: str | None, decode=lambda rows: rows):
    """Starts a query that hands each message once, as ``decode`` makes it, to ``write``, with the id of its micro-batch."""
    seen = SeenOffsets(messages.sparkSession, f"{root}/seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        distinct = one_of_each(batch, decode).persist()
        try:
            rows = seen.unseen(distinct, batch_id, copies=False)
            write(rows, batch_id)
            seen.add(rows, batch_id)  # last, so that a batch stopped before this is handled again as a whole
        finally:
            distinct.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    return with_trigger(writer, trigger).start()


def run_dedup(spark: SparkSession, messages: DataFrame, root: str, trigger: str | None = None):
    """Starts a query that appends each message once to ``root/messages``."""
    return _once(messages, root, lambda rows, i: _append(rows, i, f"{root}/messages"), trigger)


def write_rejects(rows: DataFrame, batch_id: int, table: str) -> None:
    """Appends the undecodable ones of some classified messages, with their reason."""
    _append(rows.where(F.col("reason").isNotNull())
            .select(*schemas.MESSAGE_ID, F.col("raw").alias("value"), "reason"), batch_id, table)


def run_ingest(spark: SparkSession, messages: DataFrame, root: str, trigger: str | None = None):
    """Starts ingestion; the readings, quarantine and checkpoint live under ``root``."""
    def write(rows: DataFrame, batch_id: int) -> None:
        write_rejects(rows, batch_id, f"{root}/quarantine")
        _append(rows.where(F.col("reason").isNull()).select(*schemas.READING_COLUMNS), batch_id, f"{root}/readings")

    return _once(messages, root, write, trigger, classified)


def read_readings_table(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/readings"
    return spark.read.schema(schemas.READING).parquet(path).select(*schemas.READING_COLUMNS) \
        if exists(spark, path) else spark.createDataFrame([], schemas.READING)


def with_trigger(writer, trigger: str | None):
    """``None`` runs micro-batches back to back; ``'available_now'`` processes
    what is there and stops; any other value is a processing-time interval."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)
