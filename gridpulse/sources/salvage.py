"""Recovering readings from quarantined messages whose numbers arrived as text.

A message table written from ``messages.split_by_kind`` has a folder per kind of row.  Recovered readings are appended to it as a
third kind, and a message that has one no longer counts as quarantined.  So no row is rewritten, and a second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.payload import WHITE_SPACE, decode_payloads, parse_payload, payload_text

SPLIT = ("topic string, partition int, offset long, ts timestamp, city_id long, reading double, name string, lat float, lon float, "
         "population int, area float, payload binary, reason string, kind string")
#: The payload fields without which there is no reading.
NEEDED = ["id", "powerConsumptionDiff"]


def _unquoted(payload: Column, field: str) -> Column:
    """The number that a text field holds, as JSON; ``null`` for any other field."""
    path = f"$[0].{field}"
    quoted = F.schema_of_variant(F.variant_get(payload, path, "variant")) == "STRING"
    text = F.btrim(F.try_variant_get(payload, path, "string"), F.lit(WHITE_SPACE))
    return F.when(quoted & text.rlike(r"^[-+.0-9eE]+$"), text).otherwise("null")


def salvage_readings(rejects: DataFrame) -> DataFrame:
    """Readings from undecodable messages (topic, partition, offset, ts, value) that only quote their numbers.

    The text in the quotes has to be a number that the decoder takes without them.  Attributes follow the decoder's own rules,
    so a quoted one is null.  Messages with a missing, null or other number give no row.
    """
    known = [*schemas.MESSAGE_ID, "ts"]
    first = decode_payloads(rejects.select(*known, "value")).where(F.col("reason").isin("bad_id", "bad_reading"))
    parsed = first.withColumn("_v", parse_payload(payload_text(F.col("value"))))
    numbers = F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(f'"{f}":'), _unquoted(F.col("_v"), f)) for f in NEEDED]), F.lit("}"))
    plain = parsed.select(*known, *[F.col(f"p_{c}").alias(c) for c in [*schemas.ATTRIBUTES, *NEEDED]], numbers.cast("binary").alias("_numbers"))
    both = decode_payloads(plain, "_numbers").select(
        *known, F.coalesce("id", "p_id").alias("city_id"), F.coalesce("powerConsumptionDiff", "p_powerConsumptionDiff").alias("value"),
        *schemas.ATTRIBUTES)
    return both.where("city_id is not null and value is not null")


def _stored(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    return spark.read.schema(SPLIT).parquet(path).where(F.col("kind").isin(*kinds))


def read_readings(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """The readings of a message table, by default both those decoded at once and the recovered ones."""
    return _stored(spark, path, *(kinds or ("reading", "recovered"))).withColumnRenamed("reading", "value").select(*schemas.READING_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a message table that have no reading yet."""
    recovered = _stored(spark, path, "recovered").select(*schemas.MESSAGE_ID)
    return _stored(spark, path, "quarantine").join(recovered, schemas.MESSAGE_ID, "left_anti") \
        .select(*schemas.MESSAGE_ID, "ts", F.col("payload").alias("value"), "reason")


def salvage_quarantine(spark: SparkSession, path: str) -> None:
    """Move what can be recovered from the quarantine of a message table to its readings."""
    (salvage_readings(read_quarantine(spark, path)).withColumnRenamed("value", "reading").withColumn("kind", F.lit("recovered"))
     .write.mode("append").partitionBy("kind").parquet(path))
