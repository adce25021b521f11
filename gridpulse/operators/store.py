"""Key-value semantics of the window store, expressed on append-only writes.

The store keeps every write (timewindow, city_id, attributes, power,
written_at, batch_id).  Readers resolve them: the last write per key wins
(upsert), a key lives for a time to live counted from its latest write
(expiry), and the by-city view carries each city's newest attributes.  The
progress marker is resolved the same way from its own writes.

All resolutions are grouped aggregations with map-side combining, so a
city present in every window never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.timeutil import as_timestamp, before, floor_div, to_micros
from gridpulse.operators.windows import attach_attributes, windows_beside

DEFAULT_TTL = "3600 seconds"


def latest_write(*tables: DataFrame) -> Column:
    """The greatest ``written_at`` among the given tables, as a scalar subquery.

    This is the default moment ("now") for lookups on a store: every write
    has happened and nothing has expired that the newest batch renewed.
    """
    stamps = [t.select("written_at") for t in tables]
    union = stamps[0]
    for s in stamps[1:]:
        union = union.unionByName(s)
    return union.agg(F.max("written_at")).scalar()


def _resolve_as_of(as_of, *tables: DataFrame) -> Column:
    return latest_write(*tables) if as_of is None else as_timestamp(as_of)


def upsert_by_key(writes: DataFrame, key=schemas.WINDOW_KEY) -> DataFrame:
    """The current row per key: greatest written_at, then greatest batch_id.

    Identical rows are one write; ties beyond (written_at, batch_id) are
    broken by the remaining columns so the result is deterministic.
    """
    rest = [c for c in writes.columns if c not in key and c not in ("written_at", "batch_id")]
    newest = F.max(F.struct("written_at", "batch_id", *rest)).alias("w")
    return (writes.groupBy(*key).agg(newest)
            .select(*key, *[F.col(f"w.{c}").alias(c) for c in ("written_at", "batch_id", *rest)])
            .select(*writes.columns))


def expire_rows(writes: DataFrame, as_of=None, ttl=DEFAULT_TTL) -> DataFrame:
    """Live rows at ``as_of``: writes made by then, upserted, and renewed within ``ttl``."""
    moment = _resolve_as_of(as_of, writes)
    made = writes.where(F.col("written_at") <= moment)
    return upsert_by_key(made).where(F.col("written_at") > before(moment, ttl))


def latest_attributes(writes: DataFrame) -> DataFrame:
    """By-city view: current rows carrying their city's newest attributes.

    The newest attributes come from the city's latest write among all its
    writes, superseded ones included.  The per-city table has one row per
    city, so joining it back is a small-side join.
    """
    current = upsert_by_key(writes).select("city_id", "timewindow", "power")
    newest = (writes.groupBy("city_id")
              .agg(F.max(F.struct("written_at", "batch_id", *schemas.ATTRIBUTES)).alias("a"))
              .select("city_id", *[F.col(f"a.{c}").alias(c) for c in schemas.ATTRIBUTES]))
    return (current.join(newest, "city_id")
            .select("city_id", "timewindow", "lat", "lon", "name", "area", "population", "power"))


def current_marker(marks: DataFrame, as_of=None, ttl=DEFAULT_TTL) -> DataFrame:
    """The marker that holds at ``as_of``: zero or one row (timewindow, batch_id).

    Among marker writes with ``as_of - ttl < written_at <= as_of`` the one
    with the greatest written_at, then batch_id, wins.
    """
    moment = _resolve_as_of(as_of, marks)
    alive = marks.where((F.col("written_at") <= moment)
                        & (F.col("written_at") > before(moment, ttl)))
    return _newest_mark(alive)


def _newest_mark(marks: DataFrame) -> DataFrame:
    return (marks.agg(F.max(F.struct("written_at", "batch_id", "timewindow")).alias("m"))
            .where(F.col("m").isNotNull())
            .select(F.col("m.timewindow").alias("timewindow"), F.col("m.batch_id").alias("batch_id")))


def newest_marker(marks: DataFrame) -> DataFrame:
    """The newest marker write regardless of age (no time to live)."""
    return _newest_mark(marks)


def marker_time(marker: DataFrame) -> Column:
    """The marker's window time as a scalar (null when there is no marker)."""
    return marker.select("timewindow").scalar()


def batch_window_marker(writes: DataFrame) -> DataFrame:
    """Per batch, the newest window it wrote: the value the marker takes after it."""
    return writes.groupBy("batch_id").agg(F.max("timewindow").alias("timewindow"))


def orphan_windows(writes: DataFrame, marks: DataFrame) -> DataFrame:
    """Window times stored after the newest marker: batches that stopped
    between writing data and moving the marker."""
    marker = marker_time(newest_marker(marks))
    current = upsert_by_key(writes.select("timewindow", "city_id", "written_at", "batch_id"))
    later = F.col("timewindow") > marker
    return (current.where(later | marker.isNull())
            .groupBy("timewindow").agg(F.count(F.lit(1)).alias("cities")))


def backfill_rows(readings: DataFrame, cities: DataFrame, stored: DataFrame) -> DataFrame:
    """The current row of every window that the readings give, once ``stored`` is brought up to date with them.

    ``written_at`` and ``batch_id`` are null in the rows that have to be written.  The others are stored
    already, with the same attributes and power.
    """
    master = cities.select("city_id", *[F.col(c).alias(f"_{c}") for c in schemas.ATTRIBUTES])
    alike = F.lit(True)
    for c in schemas.ATTRIBUTES:
        alike = alike & F.col(c).eqNullSafe(F.col(f"_{c}"))
    current = upsert_by_key(stored).join(master, "city_id").where(alike) \
        .select(*schemas.WINDOW_KEY, F.col("power").alias("stored_power"), "written_at", "batch_id")
    same = F.abs(F.col("summed") - F.col("stored_power")) <= 1e-6
    rows = windows_beside(readings, current).where("summed is not null").select(
        *schemas.WINDOW_KEY, F.when(same, F.col("stored_power")).otherwise(F.col("summed")).alias("power"),
        *[F.when(same, F.col(c)).alias(c) for c in ("written_at", "batch_id")])
    return attach_attributes(rows, cities).select(*schemas.STORED_COLUMNS)


def write_latency(writes: DataFrame) -> DataFrame:
    """How far stored writes trail their window, per minute of window time.

    Over distinct writes: batches and rows written, and the mean and
    greatest delay between a window's end and its write, in ms.
    """
    distinct = writes.select("timewindow", "city_id", "written_at", "batch_id").dropDuplicates()
    delay = F.unix_millis("written_at") - F.unix_millis("timewindow")
    return (distinct.groupBy(F.date_trunc("minute", "timewindow").alias("minute"))
            .agg(F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("writes"),
                 F.avg(delay).alias("avg_delay_ms"), F.max(delay).alias("max_delay_ms")))


def late_corrections(writes: DataFrame) -> DataFrame:
    """Keys written more than once (late readings corrected a window).

    One row per such key: the number of distinct writes, the power of the
    first and of the current write, their difference, and how many batches
    after the first write the current one came.
    """
    distinct = writes.select("timewindow", "city_id", "power", "written_at", "batch_id").dropDuplicates()
    per_key = distinct.groupBy("timewindow", "city_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min(F.struct("written_at", "batch_id", "power")).alias("first"),
        F.max(F.struct("written_at", "batch_id", "power")).alias("last"))
    return per_key.where(F.col("writes") > 1).select(
        "timewindow", "city_id", "writes", F.col("first.power").alias("first_power"),
        F.col("last.power").alias("final_power"),
        (F.col("last.power") - F.col("first.power")).alias("correction"),
        (F.col("last.batch_id") - F.col("first.batch_id")).alias("batches_later"))


def city_attribute_history(writes: DataFrame, chunk: str = "600 seconds") -> DataFrame:
    """Versions of each city's attributes: runs of successive writes that agree on all of them.

    One row per version, numbered from 1 for each city, valid from its first write until that of the next version.  A
    return to earlier values is a new version.  Writes are first compared with their predecessor inside chunks of time.
    Only those that differ from it, and the first of each chunk, are then put in order for the whole city.
    """
    attributes = F.struct(*schemas.ATTRIBUTES)
    made = ["written_at", "batch_id", "timewindow", "now"]
    part = floor_div(F.unix_micros("written_at"), to_micros(chunk))
    rows = writes.select("city_id", "written_at", "batch_id", "timewindow", attributes.alias("now"), part.alias("part"))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(*made)
        return (rows.withColumns({"before": F.lag("now").over(order), "place": F.row_number().over(order)})
                .where((F.col("place") == 1) | ~F.col("now").eqNullSafe(F.col("before"))).drop("before", "place"))

    order = Window.partitionBy("city_id").orderBy(*made)
    return changes(changes(rows, "city_id", "part"), "city_id").select(
        "city_id", F.row_number().over(order).alias("version"), "now.*", F.col("written_at").alias("valid_from"),
        F.lead("written_at").over(order).alias("valid_to"))


def minute_summaries(writes: DataFrame) -> DataFrame:
    """Number, least, mean and greatest power of each city's current windows per minute.

    The minute labelled M holds the windows that end after M - 60 s and not after M.
    """
    current = upsert_by_key(writes.select("timewindow", "city_id", "power", "written_at", "batch_id"))
    minute = F.timestamp_micros(-floor_div(-F.unix_micros("timewindow"), 60_000_000) * 60_000_000)
    return current.groupBy("city_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("windows"), F.min("power").alias("min_power"), F.avg("power").alias("mean_power"), F.max("power").alias("max_power"))


def fuller_summaries(archived: DataFrame, new: DataFrame) -> DataFrame:
    """One summary per city and minute: the new one, unless the archived one has more windows."""
    rest = ["min_power", "mean_power", "max_power"]
    both = archived.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    return (both.groupBy("city_id", "minute").agg(F.max(F.struct("windows", "_new", *rest)).alias("s"))
            .select("city_id", "minute", "s.windows", *[f"s.{c}" for c in rest]))


def reconcile_windows(readings: DataFrame, cities: DataFrame, writes: DataFrame, size="15 seconds") -> DataFrame:
    """Windows whose stored power differs from that of the ``readings`` of known ``cities``, or that only one side has.

    Only windows that lie wholly between the first and the last of the ``readings`` are compared.
    """
    span = readings.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    current = upsert_by_key(writes.select(*schemas.WINDOW_KEY, "power", "written_at", "batch_id")) \
        .select(*schemas.WINDOW_KEY, F.col("power").alias("stored_power"))
    known = readings.join(cities.select("city_id"), "city_id", "left_semi")
    stored, found = F.col("stored_power"), F.col("recomputed_power")
    problem = F.when(stored.isNull(), "missing").when(found.isNull(), "unfounded").when(F.abs(stored - found) > 0.005, "differs")
    return (windows_beside(known, current, size).where((before(F.col("timewindow"), size) >= first) & (F.col("timewindow") <= last))
            .select(*schemas.WINDOW_KEY, "stored_power", F.col("summed").alias("recomputed_power"))
            .withColumn("problem", problem).where("problem is not null"))
