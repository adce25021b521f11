"""Analyses of the stored window series: shares, peaks, statistics,
smoothing, deltas, trends, anomalies and rankings.

They read current rows (the store after upsert) and work per city or per
window with partial aggregations; per-city ordered computations go through
the chunked series helpers so the busiest city is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators import series

# Ordering chunk for per-city window series: one hour of window times.
HOUR_MICROS = 3_600_000_000


def power_share_of_total(current: DataFrame) -> DataFrame:
    """Each row's share of its window's total power (null when the total is 0)."""
    totals = current.groupBy("timewindow").agg(F.sum("power").alias("total"))
    return (current.select("timewindow", "city_id", "power").join(totals, "timewindow")
            .select("timewindow", "city_id", "power",
                    F.when(F.col("total") != 0, F.col("power") / F.col("total")).alias("share")))


def peak_window_per_city(current: DataFrame) -> DataFrame:
    """Each city's greatest power, the earliest window that reached it, and its row count."""
    return (current.groupBy("city_id")
            .agg(F.max(F.struct(F.col("power"), (-F.unix_micros("timewindow")).alias("neg"))).alias("p"),
                 F.count(F.lit(1)).alias("windows"))
            .select("city_id", F.timestamp_micros(-F.col("p.neg")).alias("peak_timewindow"),
                    F.col("p.power").alias("peak_power"), "windows"))


def city_power_stats(current: DataFrame) -> DataFrame:
    """Count, min, max, mean, sample standard deviation and time span per city."""
    return current.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("power").alias("min_power"),
        F.max("power").alias("max_power"),
        F.avg("power").alias("mean_power"),
        F.stddev_samp("power").alias("stddev_power"),
        F.min("timewindow").alias("first_window"),
        F.max("timewindow").alias("last_window"),
    )


def moving_average_power(current: DataFrame, n: int = 60) -> DataFrame:
    """Mean power over each row's city's last ``n`` rows up to and including it.

    Running sums per city give sum(last n) = total(i) - total(i - n); the
    value at position i - n is fetched by an equi-join on (city, position),
    which spreads evenly however long one city's series is.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    rows = current.select("city_id", F.unix_micros("timewindow").alias("t"), "timewindow", "power")
    run = series.running_total(rows, ["city_id"], "t", HOUR_MICROS, "power", "total", "pos")
    back = run.select("city_id", (F.col("pos") + n).alias("pos"), F.col("total").alias("total_back"))
    joined = run.join(back, ["city_id", "pos"], "left")
    points = F.least(F.col("pos"), F.lit(n))
    return joined.select(
        "city_id", "timewindow", "power",
        ((F.col("total") - F.coalesce("total_back", F.lit(0.0))) / points).alias("avg_power"),
        points.cast("int").alias("points"))


def power_deltas(current: DataFrame) -> DataFrame:
    """Change from the city's previous window row and the gap in ms."""
    rows = current.select("city_id", F.unix_micros("timewindow").alias("t"), "timewindow", "power")
    prev = series.previous_row(rows, ["city_id"], "t", HOUR_MICROS, ["power"])
    return prev.select("city_id", "timewindow", "power",
                       (F.col("power") - F.col("prev_power")).alias("delta"),
                       ((F.col("t") - F.col("prev_t")) / 1000).cast("long").alias("gap_ms"))


def top_cities_per_window(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-power cities of every window (ties: smaller id first)."""
    if k <= 0:
        raise ValueError("k must be positive")
    order = Window.partitionBy("timewindow").orderBy(F.desc("power"), F.asc("city_id"))
    return (current.select("timewindow", "city_id", "power", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k))


def total_power_per_window(current: DataFrame, cities: DataFrame) -> DataFrame:
    """Grid-wide load curve: reporting cities, total power and coverage per window."""
    known = cities.agg(F.count(F.lit(1))).scalar()
    return (current.groupBy("timewindow")
            .agg(F.count(F.lit(1)).alias("cities"), F.sum("power").alias("total_power"))
            .select("timewindow", "cities", "total_power",
                    (F.col("cities") / known).alias("coverage")))


def power_trend(current: DataFrame) -> DataFrame:
    """Least-squares line of power against seconds since the city's first window.

    The slope and means come from one partial aggregation (regr_* use
    numerically stable running moments); the intercept is moved to the
    city's first window.
    """
    x = F.unix_micros("timewindow") / F.lit(1_000_000.0)
    stats = current.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("power"), x).alias("slope"),
        F.avg(x).alias("mx"), F.avg("power").alias("my"), F.min(x).alias("x0"))
    enough = F.col("points") >= 2
    return stats.select(
        "city_id", "points",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("my") - F.col("slope") * (F.col("mx") - F.col("x0"))).alias("intercept"))


def anomalous_windows(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose power is more than ``threshold`` sample deviations from the city's mean."""
    stats = current.groupBy("city_id").agg(F.avg("power").alias("mean"),
                                           F.stddev_samp("power").alias("sd"),
                                           F.count(F.lit(1)).alias("n"))
    usable = stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
    z = (F.col("power") - F.col("mean")) / F.col("sd")
    return (current.select("timewindow", "city_id", "power").join(usable, "city_id")
            .select("timewindow", "city_id", "power", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def approx_power_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each city's window power.

    ``percentile_approx`` keeps a bounded sketch per city (relative rank
    error about 1 / accuracy) and merges sketches map-side.
    """
    return current.groupBy("city_id").agg(
        F.percentile_approx("power", 0.5, accuracy).alias("p50"),
        F.percentile_approx("power", 0.95, accuracy).alias("p95"))


def normalised_power(snapshot: DataFrame, cities: DataFrame) -> DataFrame:
    """Snapshot power per 1000 inhabitants and per km², using master-data sizes."""
    sizes = cities.select("city_id", F.col("population").alias("pop"), F.col("area").alias("km2"))
    j = snapshot.select("city_id", "power").join(sizes, "city_id")
    return j.select(
        "city_id", "power",
        F.when(F.col("pop") > 0, F.col("power") * 1000 / F.col("pop")).alias("per_1000_inhabitants"),
        F.when(F.col("km2") > 0, F.col("power") / F.col("km2")).alias("per_km2"))


def grid_power_layer(snapshot: DataFrame) -> DataFrame:
    """Snapshot power summed into one-degree cells of latitude and longitude."""
    placed = snapshot.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (placed.groupBy(F.floor("lat").cast("int").alias("cell_lat"),
                           F.floor("lon").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("cities"), F.sum("power").alias("power")))


def city_load_clusters(current: DataFrame, cities: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Groups cities with similar load profiles by k-means.

    Each city is described by its mean, spread, peak and trend of window
    power, and by its mean power per inhabitant and area, standardised across
    cities.  Cities of unknown size count as average there.  Spark's k-means iterates until the
    centres move less than its tolerance, i.e. until assignments settle; if they
    haven't after ``max_iter`` rounds, that is an error.
    One row per city: its cluster and the features used.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    trend = power_trend(current).select("city_id", F.coalesce("slope", F.lit(0.0)).alias("slope"))
    stats = city_power_stats(current).select(
        "city_id", "windows", "mean_power", F.coalesce("stddev_power", F.lit(0.0)).alias("spread"),
        F.col("max_power").alias("peak_power"))
    by_size = ["per_1000_inhabitants", "per_km2"]
    sized = normalised_power(stats.select("city_id", F.col("mean_power").alias("power")), cities)
    usual = {c: F.coalesce(c, sized.agg(F.avg(c)).scalar(), F.lit(0.0)) for c in by_size}
    feats = stats.join(trend, "city_id").join(sized.drop("power"), "city_id", "left").withColumns(usual)
    cols = ["mean_power", "spread", "peak_power", "slope", *by_size]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"clusters still change after {max_iter} rounds")
    return model.transform(scaled).select("city_id", F.col("cluster").cast("int").alias("cluster"),
                                          "windows", *cols)


def continued(current: DataFrame, recomputed: DataFrame) -> DataFrame:
    """The stored windows, and after the last of them the ``recomputed`` ones."""
    last = current.agg(F.max("timewindow")).scalar()
    columns = ["timewindow", "city_id", "power"]
    return current.select(*columns).unionByName(recomputed.where(last.isNull() | (F.col("timewindow") > last)).select(*columns))


def forecast_city_power(current: DataFrame, history: int = 60, horizon: int = 5,
                        step_seconds: int = 1) -> DataFrame:
    """Predicts each city's power for its next ``horizon`` windows.

    A least-squares line is fitted to the city's newest ``history`` rows
    (time in seconds) and extrapolated from its newest window; with a
    single row the forecast is that row's power.  One row per city and
    future window: city_id, timewindow, predicted_power, points.
    """
    newest = Window.partitionBy("city_id").orderBy(F.desc("timewindow"))
    # ranked alone, the rows beyond ``history`` are left out before the shuffle
    recent = current.select("city_id", "timewindow", "power", F.row_number().over(newest).alias("rank")).where(F.col("rank") <= history) \
        .withColumn("last", F.max("timewindow").over(Window.partitionBy("city_id")))
    # seconds since the newest window: large times would cost the fit its precision
    x = (F.unix_micros("timewindow") - F.unix_micros("last")) / F.lit(1_000_000.0)
    fit = recent.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("points"), F.regr_slope(F.col("power"), x).alias("slope"),
        F.avg(x).alias("mx"), F.avg("power").alias("my"), F.max("timewindow").alias("last"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(step_seconds), F.lit(horizon * step_seconds), F.lit(step_seconds))).alias("t"))
    when_ = F.timestamp_micros(F.unix_micros("last") + F.col("t") * F.lit(1_000_000))
    predicted = F.when(F.col("slope").isNull(), F.col("my")) \
        .otherwise(F.col("my") + F.col("slope") * (F.col("t") - F.col("mx")))
    return ahead.select("city_id", when_.alias("timewindow"), predicted.alias("predicted_power"),
                        F.col("points").cast("int").alias("points"))
