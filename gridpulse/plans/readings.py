"""Jobs over the message feed: decoding, window sums and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.config import new_run_dir, use_utc
from gridpulse.operators import quality, windows
from gridpulse.sources import messages as msg, salvage
from gridpulse.sources.tables import read_cities, read_messages


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return msg.decode_readings(read_messages(spark, base))


def decode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Decodes the messages in one pass into a table with two partitions:
    ``kind=reading`` holds the typed readings and ``kind=quarantine`` the
    undecodable messages with their payload and reason.  Returns the
    readings."""
    use_utc(spark)
    run = new_run_dir(spark, "decoded_messages")
    msg.split_by_kind(msg.message_identities(read_messages(spark, base))) \
        .write.partitionBy("kind").parquet(run)
    return msg.readings_of_split(spark.read.parquet(f"{run}/kind=reading"))


def salvage_readings(spark: SparkSession, base: str) -> DataFrame:
    """Decodes the messages into a table, moves readings whose numbers arrived as text from its quarantine to
    its readings, and returns these."""
    use_utc(spark)
    run = new_run_dir(spark, "salvaged_messages")
    msg.split_by_kind(msg.message_identities(read_messages(spark, base))).write.partitionBy("kind").parquet(run)
    salvage.salvage_quarantine(spark, run)
    return salvage.read_readings(spark, run, "recovered")


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return msg.message_rejects(read_messages(spark, base))


def dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return msg.dedup_messages(read_messages(spark, base))


def encode_readings(spark: SparkSession, base: str) -> DataFrame:
    return msg.encode_readings(_readings(spark, base))


def publish_readings(spark: SparkSession, base: str) -> DataFrame:
    """Publishes encoded readings to a folder sink and reads the messages back."""
    target = new_run_dir(spark, "published_readings")
    msg.publish_messages(msg.encode_readings(_readings(spark, base)), target)
    return spark.read.parquet(target).select("key", "value")


def sliding_power(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_power(_readings(spark, base), "15 seconds", "1 second")


def tumbling_power(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_power(_readings(spark, base), "60 seconds")


def enrich_readings(spark: SparkSession, base: str) -> DataFrame:
    return windows.enrich_readings(_readings(spark, base), read_cities(spark, base))


def enriched_windows(spark: SparkSession, base: str) -> DataFrame:
    return windows.enriched_windows(_readings(spark, base), read_cities(spark, base))


def validate_readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    identities = msg.message_identities(read_messages(spark, base))
    return quality.validate_readings(identities, read_cities(spark, base))


def reading_rate(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return quality.reading_rate(msg.message_identities(read_messages(spark, base)))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return quality.offset_gaps(read_messages(spark, base))


def late_readings(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_readings(_readings(spark, base), "15 seconds")


def outage_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.outage_gaps(_readings(spark, base), "60 seconds")


def unknown_city_readings(spark: SparkSession, base: str) -> DataFrame:
    return quality.unknown_city_readings(_readings(spark, base), read_cities(spark, base))


def attribute_drift(spark: SparkSession, base: str) -> DataFrame:
    return quality.attribute_drift(_readings(spark, base), read_cities(spark, base))


def silent_cities(spark: SparkSession, base: str) -> DataFrame:
    return quality.silent_cities(read_cities(spark, base), _readings(spark, base))


def approx_distinct_cities(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_distinct_cities(_readings(spark, base))


def approx_top_cities(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_top_cities(_readings(spark, base))
