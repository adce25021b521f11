"""Broker messages: decoding into readings, quarantine, copies and encoding.

Messages are identified by (topic, partition, offset); a redelivered copy
repeats an identity with identical content.  Messages are dealt by identity once,
which brings copies together and spreads the decoding over the cluster, however few
files hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.payload import REJECT_REASONS, decode_payloads


def classify_messages(messages: DataFrame) -> DataFrame:
    """One row per input row: identity, ts, reason (null when decodable), the
    raw payload of undecodable messages only, and the typed reading fields.
    Copies are not removed here."""
    base = messages.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value")
    decoded = decode_payloads(base, "value")
    return decoded.select(
        "topic", "partition", "offset", "ts", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"),
        F.col("p_id").alias("city_id"),
        F.col("p_powerConsumptionDiff").alias("value_kw"),
        *[F.col(f"p_{a}").alias(a) for a in schemas.ATTRIBUTES],
    )


def message_identities(messages: DataFrame) -> DataFrame:
    """One row per message identity: its decoding and ``rows``, the number of
    table rows (deliveries) at that identity.

    The payload is decoded after the only shuffle.  The reason is kept as a small integer code, so jobs
    that need only numeric fields aggregate in a hash table.  Filters on the decoding are applied above this
    aggregate, so the decoder runs once per row.
    """
    classified = classify_messages(messages.repartition(*schemas.MESSAGE_ID))
    code = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason")),
                      F.lit(0)).cast("int")
    coded = classified.select(*[c for c in classified.columns if c != "reason"], code.alias("reason_code"))
    carried = [c for c in coded.columns if c not in schemas.MESSAGE_ID]
    grouped = (coded.groupBy(*schemas.MESSAGE_ID)
               .agg(F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in carried]))
    reason = F.when(F.col("reason_code") > 0,
                    F.element_at(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason_code")))
    return grouped.select(*[c for c in grouped.columns if c != "reason_code"], reason.alias("reason"))


def readings_of(identities: DataFrame) -> DataFrame:
    """The decodable identities as typed readings."""
    return identities.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "ts", "city_id",
        F.col("value_kw").alias("value"), *schemas.ATTRIBUTES)


def rejects_of(identities: DataFrame) -> DataFrame:
    """The undecodable identities with their payload and reason."""
    return identities.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("raw").alias("value"), "reason")


def split_by_kind(identities: DataFrame) -> DataFrame:
    """Readings and rejects in one frame, told apart by ``kind`` ('reading'
    or 'quarantine'), so one write stores both.  The reading is stored as
    ``reading`` and the raw payload of a reject as ``payload``; see
    ``readings_of_split`` and ``rejects_of_split`` to read them back."""
    kind = F.when(F.col("reason").isNull(), F.lit("reading")).otherwise(F.lit("quarantine"))
    return identities.select(*schemas.MESSAGE_ID, "ts", "city_id", F.col("value_kw").alias("reading"),
                             *schemas.ATTRIBUTES, F.col("raw").alias("payload"), "reason", kind.alias("kind"))


def readings_of_split(stored: DataFrame) -> DataFrame:
    """The readings of a table written from ``split_by_kind``."""
    return stored.select(*schemas.MESSAGE_ID, "ts", "city_id", F.col("reading").alias("value"),
                         *schemas.ATTRIBUTES)


def rejects_of_split(stored: DataFrame) -> DataFrame:
    """The rejects of a table written from ``split_by_kind``."""
    return stored.select(*schemas.MESSAGE_ID, F.col("payload").alias("value"), "reason")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Typed readings, one per distinct message identity with a decodable payload."""
    return readings_of(message_identities(messages))


def newest_reading_ms(messages: DataFrame) -> int | None:
    """The time of the newest reading in epoch milliseconds; null without readings.

    Only the newest minute is decoded, unless no message in it is a reading.
    """
    def newest(some: DataFrame) -> int | None:
        return classify_messages(some).where(F.col("reason").isNull()).agg(F.unix_millis(F.max("ts"))).first()[0]

    last = messages.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    if last is None:
        return None
    recent = newest(messages.where(F.col("timestamp") > F.timestamp_micros(F.lit(last - 60_000_000))))
    return newest(messages) if recent is None else recent


def stored_readings(messages: DataFrame, path: str) -> DataFrame:
    """Time, city and value of the readings, written to ``path`` so that several uses decode the messages once."""
    decode_readings(messages).select("ts", "city_id", "value").write.parquet(path)
    return messages.sparkSession.read.parquet(path)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become readings, once per identity, with a reason."""
    return rejects_of(message_identities(messages))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Number of distinct undecodable messages per reason."""
    return (message_identities(messages).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity; copies are identical, so any one is kept.

    Copies are rare, so messages are dealt by identity first: looking for copies in each part of the input would
    only sort all payloads once more.
    """
    return messages.repartition(*schemas.MESSAGE_ID).dropDuplicates(schemas.MESSAGE_ID).select(*schemas.MESSAGE_COLUMNS)


def encode_payload(readings: DataFrame) -> Column:
    """A reading as a UTF-8 JSON payload with the producer's field names.

    Nulls are written as JSON null so that every payload carries all seven
    fields.
    """
    body = F.struct(
        F.col("city_id").alias("id"),
        *[F.col(a) for a in schemas.ATTRIBUTES],
        F.col("value").alias("powerConsumptionDiff"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Identity plus the encoded payload of each reading."""
    return readings.select("topic", "partition", "offset", encode_payload(readings).alias("payload"))


def as_messages(encoded: DataFrame) -> DataFrame:
    """Encoded readings as keyless messages: a null key and the payload as value."""
    return encoded.select(F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value"))


def publish_messages(encoded: DataFrame, target: str, fmt: str = "parquet",
                     topic: str | None = None, options: dict | None = None) -> None:
    """Write keyless messages to a broker topic (``fmt='kafka'``) or a folder sink."""
    out = as_messages(encoded)
    writer = out.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", topic or target).save()
    else:
        writer.mode("append").format(fmt).save(target)
