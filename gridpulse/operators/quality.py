"""Data-quality reports on the message feed and the master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.text import name_key
from gridpulse.functions.timeutil import to_micros
from gridpulse.operators import series

# Ordering chunks: offsets of one topic partition, and reading times of one city.
OFFSET_CHUNK = 100_000
HOUR_MICROS = 3_600_000_000


def _report(counts: DataFrame, rules: list[str], label: str, value: str) -> DataFrame:
    """Turns a one-row table of per-rule counts into one row per rule."""
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS ({label}, {value})")


def validate_readings(identities: DataFrame, cities: DataFrame) -> DataFrame:
    """Plausibility counts over decodable readings: out_of_range, unknown_city
    and redelivered (copies beyond the first at a reading's identity).

    ``identities`` is one row per message identity with its delivery count
    (see ``message_identities``)."""
    ok = identities.where(F.col("reason").isNull()).select("city_id", F.col("value_kw").alias("value"), "rows")
    known = cities.select("city_id", F.lit(True).alias("known"))
    flagged = ok.join(known, "city_id", "left")
    counts = flagged.agg(
        F.coalesce(F.sum(F.when((F.col("value") < 0) | (F.col("value") >= 100), 1)), F.lit(0)).alias("out_of_range"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), 1)), F.lit(0)).alias("unknown_city"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("redelivered"))
    return _report(counts, ["out_of_range", "unknown_city", "redelivered"], "rule", "readings")


def _flag(cond):
    return F.coalesce(F.sum(F.when(cond, 1)), F.lit(0))


def city_master_quality(cities: DataFrame) -> DataFrame:
    """Counts of master rows breaking each rule; all eight rules always present."""
    key = name_key(F.col("name"))
    keyed = cities.select("*", key.alias("key"))
    shared = (keyed.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .select("key", F.lit(True).alias("shared")))
    rows = keyed.join(shared, "key", "left")
    counts = rows.agg(
        _flag(F.col("name").isNull()).alias("null_name"),
        _flag(F.col("name") != F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")).alias("untrimmed_name"),
        _flag(F.col("lat").isNull() | F.col("lon").isNull()).alias("null_position"),
        _flag((F.col("lat") < -90) | (F.col("lat") > 90) | (F.col("lon") < -180) | (F.col("lon") > 180)).alias("bad_position"),
        _flag(F.col("population").isNull()).alias("null_population"),
        _flag(F.col("population") <= 0).alias("non_positive_population"),
        _flag(F.col("area").isNull()).alias("null_area"),
        _flag(F.col("shared").isNotNull()).alias("shared_name"))
    rules = ["null_name", "untrimmed_name", "null_position", "bad_position", "null_population",
             "non_positive_population", "null_area", "shared_name"]
    return _report(counts, rules, "rule", "cities")


def find_city_by_name(cities: DataFrame, q) -> DataFrame:
    """Cities whose name has the same normal form as ``q``."""
    query = q if not isinstance(q, str) else F.lit(q)
    return (cities.where(F.col("name").isNotNull())
            .where(name_key(F.col("name")) == name_key(query))
            .select("city_id", "name"))


def unknown_city_readings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city id missing from the master: count, first and last time, and
    the payload name of its earliest (partition, offset)."""
    unknown = readings.join(cities.select("city_id"), "city_id", "left_anti")
    return (unknown.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.min(F.struct("partition", "offset", "name")).alias("first"))
            .select("city_id", "readings", "first_ts", "last_ts", F.col("first.name").alias("payload_name")))


def attribute_drift(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Cities whose readings carry attributes other than the master's."""
    master = cities.select("city_id", *[F.col(a).alias(f"m_{a}") for a in schemas.ATTRIBUTES])
    j = readings.join(master, "city_id")
    same = None
    for a in schemas.ATTRIBUTES:
        eq = F.col(a).eqNullSafe(F.col(f"m_{a}"))
        same = eq if same is None else same & eq
    differs = ~same
    return (j.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(differs, 1)).alias("differing"),
                 F.max(F.when(differs, F.col("ts"))).alias("last_differing_ts"))
            .where(F.col("differing") > 0))


def silent_cities(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Master cities without a single decodable reading."""
    seen = readings.select("city_id").distinct()
    return cities.join(seen, "city_id", "left_anti").select("city_id", "name")


def late_readings(readings: DataFrame, lateness="15 seconds") -> DataFrame:
    """Per city, readings whose ts lies more than ``lateness`` behind the
    greatest ts of earlier offsets on the same topic partition."""
    limit_ms = to_micros(lateness) // 1000
    rows = readings.select("topic", "partition", "offset", "city_id", F.unix_millis("ts").alias("ms"))
    prior = series.max_before(rows, ["topic", "partition"], "offset", OFFSET_CHUNK, "ms", "prior_ms")
    late = prior.select("city_id", (F.col("prior_ms") - F.col("ms")).alias("lateness")) \
                .where(F.col("lateness") > limit_ms)
    return late.groupBy("city_id").agg(F.count(F.lit(1)).alias("late_readings"),
                                       F.max("lateness").alias("max_lateness_ms"))


def outage_gaps(readings: DataFrame, gap="60 seconds") -> DataFrame:
    """Consecutive distinct reading times of a city more than ``gap`` apart."""
    limit = to_micros(gap)
    times = readings.select("city_id", F.unix_micros("ts").alias("t")).distinct()
    prev = series.previous_row(times, ["city_id"], "t", HOUR_MICROS, [])
    return (prev.where(F.col("t") - F.col("prev_t") > limit)
            .select("city_id", F.timestamp_micros("prev_t").alias("gap_start"),
                    F.timestamp_micros("t").alias("gap_end"),
                    ((F.col("t") - F.col("prev_t")) / 1000).cast("long").alias("gap_ms")))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of offsets missing between a topic partition's first and last offset."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    prev = series.previous_row(offsets, ["topic", "partition"], "offset", OFFSET_CHUNK, [])
    return (prev.where(F.col("offset") - F.col("prev_offset") > 1)
            .select("topic", "partition", (F.col("prev_offset") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def reading_rate(identities: DataFrame) -> DataFrame:
    """Per second of message time: distinct messages, decodable ones, and extra copies."""
    return (identities.groupBy(F.date_trunc("second", "ts").alias("second"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("readings"),
                 F.sum(F.col("rows") - 1).cast("long").alias("copies")))


def approx_distinct_cities(readings: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct reporting cities per minute.

    ``exact`` (the default) groups by (minute, city) first: that set is
    bounded by minutes times cities, not by the number of readings, and it
    combines map-side, so the exact count costs about what a sketch costs.
    ``sketch`` uses HyperLogLog++ with relative error ``rsd`` instead, for
    keys that are not bounded like cities are.
    """
    minute = F.date_trunc("minute", "ts").alias("minute")
    if method == "sketch":
        return readings.groupBy(minute).agg(F.approx_count_distinct("city_id", rsd).alias("cities"))
    pairs = readings.groupBy(minute, "city_id").agg(F.lit(1).alias("_one")).select("minute")
    return pairs.groupBy("minute").agg(F.count(F.lit(1)).alias("cities"))


def approx_top_cities(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities sending at least ``share`` of all readings, with their counts.

    Per-city counts combine map-side into one row per city, which is
    bounded by the master data, so the counts are exact at no extra cost.
    """
    total = readings.agg(F.count(F.lit(1))).scalar()
    counts = readings.groupBy("city_id").agg(F.count(F.lit(1)).alias("readings"))
    return counts.where(F.col("readings") >= total * F.lit(share))


