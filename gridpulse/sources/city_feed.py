"""Master data: raw CSV lines of the city files, parsed and merged.

Lines come in the files' own field order (id, area, lat, lon, name,
population), not the table's.  A line is tokenised by one regular
expression that accepts exactly six fields, bare or double-quoted (a
doubled quote inside a quoted field is one quote), so parsing is a
per-row JVM expression with no Python on the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse import schemas

# One CSV field: a quoted field with doubled quotes inside, or a bare field.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD = "^" + ",".join([f"({_FIELD})"] * 6) + "$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _unquote(raw: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), '""', '"')
    text = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(text != "", text)


def parse_city_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and a reason (null for a good line)."""
    line = F.regexp_replace(F.col("line"), "\r$", "")
    fields = {name: _unquote(F.regexp_extract(F.col("_l"), _RECORD, i + 1))
              for i, name in enumerate(schemas.CITY_FILE_ORDER)}
    parsed = feed.select("file_name", "line_no", "line", line.alias("_l"))
    parsed = parsed.select("file_name", "line_no", "line", "_l",
                           F.col("_l").rlike(_RECORD).alias("_six"),
                           *[v.alias(f"_{k}") for k, v in fields.items()])
    ok_id = F.col("_city_id").rlike(_INTEGER) & F.col("_city_id").try_cast("long").isNotNull()
    ok_num = None
    for c in ("_area", "_lat", "_lon"):
        one = F.col(c).isNull() | F.col(c).rlike(_DECIMAL)
        ok_num = one if ok_num is None else ok_num & one
    ok_pop = F.col("_population").isNull() | (
        F.col("_population").rlike(_INTEGER) & F.col("_population").try_cast("int").isNotNull())
    reason = (F.when(F.trim(F.col("_l")) == "", "empty_line")
              .when(F.lower(F.split(F.col("_l"), ",").getItem(0)).isin("id", '"id"'), "header")
              .when(~F.col("_six"), "field_count")
              .when(~ok_id, "bad_id")
              .when(~ok_num, "bad_number")
              .when(~ok_pop, "bad_population"))
    return parsed.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        F.col("_city_id").try_cast("long").alias("city_id"),
        F.col("_name").alias("name"),
        F.col("_lat").try_cast("float").alias("lat"),
        F.col("_lon").try_cast("float").alias("lon"),
        F.col("_population").try_cast("int").alias("population"),
        F.col("_area").try_cast("float").alias("area"))


def load_city_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine) of the feed.  Good rows keep file order and
    carry file_name and line_no; the quarantine keeps the raw line and reason."""
    parsed = parse_city_lines(feed)
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "city_id", "name", "lat", "lon", "population", "area")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def refresh_cities(cities: DataFrame, good: DataFrame) -> DataFrame:
    """The city table after upserting the newest good line per city.

    The winning line (greatest file name, then line number) replaces all
    five attributes, nulls included; cities without a line stay as they
    are and ids found only in the feed are added.
    """
    winners = (good.groupBy("city_id")
               .agg(F.max(F.struct("file_name", "line_no", *schemas.ATTRIBUTES)).alias("w"))
               .select("city_id", F.lit(True).alias("_new"),
                       *[F.col(f"w.{a}").alias(f"_n_{a}") for a in schemas.ATTRIBUTES]))
    merged = cities.join(winners, "city_id", "full_outer")
    return merged.select(
        "city_id",
        *[F.when(F.col("_new"), F.col(f"_n_{a}")).otherwise(F.col(a)).alias(a)
          for a in schemas.ATTRIBUTES]).select(*schemas.CITY_COLUMNS)


def scan_cities(cities: DataFrame) -> DataFrame:
    """The master data's six typed columns, as stored."""
    return cities.select(*schemas.CITY_COLUMNS)


def read_city_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine) of master-data CSV files, as ``load_city_feed`` gives them.

    ``line_no`` only orders the lines of a file here; it may leave numbers out.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"),
                                         F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return load_city_feed(lines)
