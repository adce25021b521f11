"""The lookups the dashboard service answers, on live rows of the store.

Each lookup returns a DataFrame.  Single-key forms filter on the key before
the store is resolved: the filter is on a grouping column of the upsert, so
the optimizer moves it below the aggregation and into the Parquet scan.
The all-keys forms (recent history of every city, every window's snapshot)
are the ones that scale to many requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.timeutil import from_epoch_millis
from gridpulse.operators import store

DEFAULT_LIMIT = 60


def check_limit(limit: int) -> int:
    if limit is None or int(limit) <= 0:
        raise ValueError(f"limit must be positive, got {limit!r}")
    return int(limit)


def snapshot_at(writes: DataFrame, t_ms, as_of=None, ttl=store.DEFAULT_TTL) -> DataFrame:
    """All cities of the live window whose time is exactly ``t_ms`` (epoch ms)."""
    moment = store._resolve_as_of(as_of, writes)
    at = from_epoch_millis(t_ms if not isinstance(t_ms, (int, float)) else F.lit(int(t_ms)))
    live = store.expire_rows(writes.where(F.col("timewindow") == at), moment, ttl)
    return live.select("city_id", "lat", "lon", "name", "area", "population", "power")


def latest_snapshot(writes: DataFrame, marks: DataFrame, as_of=None,
                    ttl=store.DEFAULT_TTL) -> DataFrame:
    """The live rows of the window that the marker names at ``as_of``."""
    moment = store._resolve_as_of(as_of, writes, marks)
    marker = store.marker_time(store.current_marker(marks, moment, ttl))
    live = store.expire_rows(writes.where(F.col("timewindow") == marker), moment, ttl)
    return live.select(*schemas.WINDOW_ROW)


def most_recent_timestamp(marks: DataFrame, as_of=None, ttl=store.DEFAULT_TTL) -> DataFrame:
    """Exactly one row: the marker in epoch ms, or 0 when none holds."""
    marker = store.current_marker(marks, as_of, ttl)
    return marker.agg(F.coalesce(F.max(F.unix_millis("timewindow")), F.lit(0)).alias("timestamp"))


def city_history(writes: DataFrame, city_id, limit: int = DEFAULT_LIMIT, as_of=None,
                 ttl=store.DEFAULT_TTL) -> DataFrame:
    """A city's newest ``limit`` live rows, newest first: (timewindow, power)."""
    limit = check_limit(limit)
    moment = store._resolve_as_of(as_of, writes)
    key = city_id if not isinstance(city_id, int) else F.lit(city_id)
    narrow = writes.select("timewindow", "city_id", "power", "written_at", "batch_id")
    live = store.expire_rows(narrow.where(F.col("city_id") == key), moment, ttl)
    return live.select("timewindow", "power").orderBy(F.desc("timewindow")).limit(limit)


def recent_history_all(writes: DataFrame, limit: int = DEFAULT_LIMIT, as_of=None,
                       ttl=store.DEFAULT_TTL) -> DataFrame:
    """Every city's newest ``limit`` live rows with their rank (1 = newest).

    The rank filter lets the planner cut each city to ``limit`` rows on the
    map side before the shuffle, so a busy city sends few rows.
    """
    limit = check_limit(limit)
    moment = store._resolve_as_of(as_of, writes)
    narrow = writes.select("timewindow", "city_id", "power", "written_at", "batch_id")
    live = store.expire_rows(narrow, moment, ttl)
    rank = F.row_number().over(Window.partitionBy("city_id").orderBy(F.desc("timewindow")))
    return (live.select("city_id", "timewindow", "power", rank.alias("rank"))
            .where(F.col("rank") <= limit))


def last_known_state(writes: DataFrame, marks: DataFrame, as_of=None,
                     ttl=store.DEFAULT_TTL) -> DataFrame:
    """Each city's newest live row at or before the marker, flagged visible
    when it is in the marker's window."""
    moment = store._resolve_as_of(as_of, writes, marks)
    marker = store.marker_time(store.current_marker(marks, moment, ttl))
    narrow = writes.select("timewindow", "city_id", "power", "written_at", "batch_id")
    live = store.expire_rows(narrow, moment, ttl).where(F.col("timewindow") <= marker)
    newest = live.groupBy("city_id").agg(F.max(F.struct("timewindow", "power")).alias("r"))
    return newest.select("city_id", F.col("r.timewindow").alias("timewindow"),
                         F.col("r.power").alias("power"),
                         (F.col("r.timewindow") == marker).alias("visible"))


def vanished_cities(writes: DataFrame, marks: DataFrame, as_of=None,
                    ttl=store.DEFAULT_TTL) -> DataFrame:
    """Cities seen before the marker's window but absent from it."""
    state = last_known_state(writes, marks, as_of, ttl)
    return state.where(~F.col("visible")).select("city_id", F.col("timewindow").alias("last_timewindow"))


def city_detail(writes: DataFrame, marks: DataFrame, city_id, limit: int = DEFAULT_LIMIT,
                as_of=None, ttl=store.DEFAULT_TTL) -> DataFrame:
    """One row for a city in the latest snapshot: attributes, power and its
    newest history points; no row for any other city."""
    limit = check_limit(limit)
    moment = store._resolve_as_of(as_of, writes, marks)
    key = city_id if not isinstance(city_id, int) else F.lit(city_id)
    one_city = writes.where(F.col("city_id") == key)
    snap = latest_snapshot(one_city, marks, moment, ttl)
    newest = Window.partitionBy("city_id").orderBy(F.desc("timewindow"))
    points = (store.expire_rows(one_city, moment, ttl)
              .select("city_id", "timewindow", "power", F.row_number().over(newest).alias("rank"))
              .where(F.col("rank") <= limit)
              .groupBy("city_id")
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.unix_millis("timewindow").alias("timestamp"), "power")), asc=False).alias("history")))
    return (snap.join(points, "city_id")
            .select("city_id", "name", "lat", "lon", "population", "area", "power", "history"))
