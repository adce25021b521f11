"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is written against the tables registered as views under
their own names, with each job's default parameters; the tests run it with
DuckDB and compare the rows with the Spark job.  ``AS_OF`` is the default
moment of the lookups: the newest write in the store.
"""

AS_OF = "(SELECT max(written_at) FROM power_windows)"
AS_OF_BOTH = ("(SELECT max(w) FROM (SELECT max(written_at) AS w FROM power_windows "
              "UNION ALL SELECT max(written_at) FROM window_marks))")

# Decodable readings, one per message identity.
DECODE_READINGS = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM meter_messages),
t AS (SELECT *, trim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt LIKE '{%}' AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
      FROM t)
SELECT topic, "partition", "offset", ts,
       CAST(json_extract(js, '$.id') AS BIGINT) AS city_id,
       CAST(json_extract(js, '$.powerConsumptionDiff') AS DOUBLE) AS value,
       CASE WHEN json_type(js, '$.name') = 'VARCHAR' THEN json_extract_string(js, '$.name') END AS name,
       CASE WHEN json_type(js, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(js, '$.lat') AS FLOAT) END AS lat,
       CASE WHEN json_type(js, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(js, '$.lon') AS FLOAT) END AS lon,
       CASE WHEN json_type(js, '$.population') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(js, '$.population') AS INTEGER) END AS population,
       CASE WHEN json_type(js, '$.area') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(js, '$.area') AS FLOAT) END AS area
FROM j
WHERE json_type(js, '$.id') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(json_extract(js, '$.id') AS BIGINT) IS NOT NULL
  AND json_type(js, '$.powerConsumptionDiff') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""

# 15 s windows sliding every second, labelled by their end.
SLIDING_POWER = f"""
WITH readings AS ({DECODE_READINGS}),
slots AS (SELECT city_id, epoch_us(ts) // 1000000 AS slot, sum(value) AS v FROM readings GROUP BY ALL)
SELECT make_timestamp((slot + k) * 1000000) AS timewindow, city_id, sum(v) AS power
FROM slots, range(1, 16) AS g(k)
GROUP BY ALL
"""

# One-minute intervals labelled by their end.
TUMBLING_POWER = f"""
WITH readings AS ({DECODE_READINGS})
SELECT make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000) AS timewindow, city_id,
       sum(value) AS power, count(*) AS readings
FROM readings GROUP BY ALL
"""

MESSAGE_REJECTS = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM meter_messages),
t AS (SELECT *, trim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt LIKE '{{%}}' AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
      FROM t),
r AS (SELECT CASE WHEN value IS NULL THEN 'null_value'
                  WHEN js IS NULL THEN 'not_json'
                  WHEN coalesce(json_type(js, '$.id') NOT IN ('BIGINT', 'UBIGINT')
                                OR TRY_CAST(json_extract(js, '$.id') AS BIGINT) IS NULL, true) THEN 'bad_id'
                  WHEN coalesce(json_type(js, '$.powerConsumptionDiff') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
                       THEN 'bad_reading' END AS reason
      FROM j)
SELECT reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

DEDUP_MESSAGES = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM meter_messages"

UPSERT_BY_KEY = """
SELECT DISTINCT timewindow, city_id, lat, lon, name, area, population, power, written_at, batch_id
FROM power_windows
QUALIFY row_number() OVER (PARTITION BY timewindow, city_id ORDER BY written_at DESC, batch_id DESC) = 1
"""

EXPIRE_ROWS = f"""
WITH made AS (SELECT * FROM power_windows WHERE written_at <= {AS_OF}),
cur AS (SELECT * FROM made
        QUALIFY row_number() OVER (PARTITION BY timewindow, city_id ORDER BY written_at DESC, batch_id DESC) = 1)
SELECT timewindow, city_id, lat, lon, name, area, population, power, written_at, batch_id FROM cur
WHERE written_at > {AS_OF} - INTERVAL 3600 SECOND
"""

BATCH_WINDOW_MARKER = "SELECT batch_id, max(timewindow) AS timewindow FROM power_windows GROUP BY batch_id"

CURRENT_MARKER = """
SELECT timewindow, batch_id FROM window_marks
WHERE written_at <= (SELECT max(written_at) FROM window_marks)
  AND written_at > (SELECT max(written_at) FROM window_marks) - INTERVAL 3600 SECOND
ORDER BY written_at DESC, batch_id DESC LIMIT 1
"""

MARKER_AT_AS_OF = f"""
(SELECT timewindow FROM window_marks
 WHERE written_at <= {AS_OF_BOTH} AND written_at > {AS_OF_BOTH} - INTERVAL 3600 SECOND
 ORDER BY written_at DESC, batch_id DESC LIMIT 1)
"""

LIVE_AT_BOTH = f"""
(SELECT * FROM (SELECT * FROM power_windows WHERE written_at <= {AS_OF_BOTH}
                QUALIFY row_number() OVER (PARTITION BY timewindow, city_id
                                           ORDER BY written_at DESC, batch_id DESC) = 1)
 WHERE written_at > {AS_OF_BOTH} - INTERVAL 3600 SECOND)
"""

MOST_RECENT_TIMESTAMP = f"""
SELECT CAST(coalesce((SELECT epoch_ms(timewindow) FROM window_marks
                      WHERE written_at <= {AS_OF_BOTH} AND written_at > {AS_OF_BOTH} - INTERVAL 3600 SECOND
                      ORDER BY written_at DESC, batch_id DESC LIMIT 1), 0) AS BIGINT) AS timestamp
"""

LATEST_SNAPSHOT = f"""
SELECT timewindow, city_id, lat, lon, name, area, population, power
FROM {LIVE_AT_BOTH} AS l WHERE timewindow = {MARKER_AT_AS_OF}
"""

SNAPSHOT_AT = f"""
WITH live AS ({EXPIRE_ROWS})
SELECT city_id, lat, lon, name, area, population, power FROM live
WHERE timewindow = (SELECT max(timewindow) FROM power_windows)
"""

BUSIEST_CITY = """
(SELECT city_id FROM power_windows GROUP BY city_id ORDER BY count(*) DESC, city_id ASC LIMIT 1)
"""

CITY_HISTORY = f"""
WITH live AS ({EXPIRE_ROWS})
SELECT timewindow, power FROM live WHERE city_id = {BUSIEST_CITY}
ORDER BY timewindow DESC LIMIT 60
"""

RECENT_HISTORY_ALL = f"""
WITH live AS ({EXPIRE_ROWS})
SELECT city_id, timewindow, power,
       CAST(row_number() OVER (PARTITION BY city_id ORDER BY timewindow DESC) AS INTEGER) AS rank
FROM live QUALIFY rank <= 60
"""

LAST_KNOWN_STATE = f"""
WITH l AS (SELECT * FROM {LIVE_AT_BOTH} AS x WHERE timewindow <= {MARKER_AT_AS_OF})
SELECT city_id, timewindow, power, timewindow = {MARKER_AT_AS_OF} AS visible
FROM l QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY timewindow DESC) = 1
"""

VANISHED_CITIES = f"""
SELECT city_id, timewindow AS last_timewindow FROM ({LAST_KNOWN_STATE}) AS s WHERE NOT visible
"""

GRID_POWER_LAYER = f"""
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(*) AS cities, sum(power) AS power
FROM ({LATEST_SNAPSHOT}) AS s WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""

NORMALISED_POWER = f"""
SELECT s.city_id, s.power,
       CASE WHEN c.population > 0 THEN s.power * 1000 / c.population END AS per_1000_inhabitants,
       CASE WHEN c.area > 0 THEN s.power / c.area END AS per_km2
FROM ({LATEST_SNAPSHOT}) AS s JOIN cities AS c USING (city_id)
"""

ORPHAN_WINDOWS = f"""
WITH cur AS ({UPSERT_BY_KEY}),
mark AS (SELECT timewindow FROM window_marks ORDER BY written_at DESC, batch_id DESC LIMIT 1)
SELECT timewindow, count(*) AS cities FROM cur
WHERE (SELECT count(*) FROM mark) = 0 OR timewindow > (SELECT timewindow FROM mark)
GROUP BY timewindow
"""

POWER_SHARE_OF_TOTAL = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT timewindow, city_id, power,
       CASE WHEN sum(power) OVER (PARTITION BY timewindow) <> 0
            THEN power / sum(power) OVER (PARTITION BY timewindow) END AS share
FROM cur
"""

PEAK_WINDOW_PER_CITY = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT city_id, arg_min(timewindow, timewindow) FILTER (WHERE power = mx) AS peak_timewindow,
       max(power) AS peak_power, count(*) AS windows
FROM (SELECT *, max(power) OVER (PARTITION BY city_id) AS mx FROM cur) GROUP BY city_id
"""

CITY_POWER_STATS = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT city_id, count(*) AS windows, min(power) AS min_power, max(power) AS max_power,
       avg(power) AS mean_power, stddev_samp(power) AS stddev_power,
       min(timewindow) AS first_window, max(timewindow) AS last_window
FROM cur GROUP BY city_id
"""

MOVING_AVERAGE_POWER = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT city_id, timewindow, power,
       avg(power) OVER w AS avg_power, CAST(count(*) OVER w AS INTEGER) AS points
FROM cur
WINDOW w AS (PARTITION BY city_id ORDER BY timewindow ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

POWER_DELTAS = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT city_id, timewindow, power,
       power - lag(power) OVER w AS delta,
       (epoch_us(timewindow) - epoch_us(lag(timewindow) OVER w)) // 1000 AS gap_ms
FROM cur WINDOW w AS (PARTITION BY city_id ORDER BY timewindow)
"""

TOP_CITIES_PER_WINDOW = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT timewindow, city_id, power,
       CAST(row_number() OVER (PARTITION BY timewindow ORDER BY power DESC, city_id ASC) AS INTEGER) AS rank
FROM cur QUALIFY rank <= 10
"""

TOTAL_POWER_PER_WINDOW = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT timewindow, count(*) AS cities, sum(power) AS total_power,
       count(*) / (SELECT count(*) FROM cities) AS coverage
FROM cur GROUP BY timewindow
"""

ANOMALOUS_WINDOWS = f"""
WITH cur AS ({UPSERT_BY_KEY}),
s AS (SELECT city_id, avg(power) AS m, stddev_samp(power) AS sd, count(*) AS n FROM cur GROUP BY city_id)
SELECT timewindow, city_id, power, (power - m) / sd AS z
FROM cur JOIN s USING (city_id)
WHERE n >= 2 AND sd > 0 AND abs((power - m) / sd) > 3
"""

TOTAL_WEIGHT = """
SELECT CAST(coalesce(sum(greatest(coalesce(population, 0), 0)), 0) AS BIGINT) AS total FROM cities
"""

CUMULATIVE_WEIGHT = """
SELECT city_id, weight, CAST(hi - weight AS BIGINT) AS lo, CAST(hi AS BIGINT) AS hi FROM (
  SELECT city_id, CAST(greatest(coalesce(population, 0), 0) AS BIGINT) AS weight,
         sum(greatest(coalesce(population, 0), 0)) OVER (ORDER BY city_id) AS hi
  FROM cities)
"""

SCAN_CITIES = "SELECT city_id, name, lat, lon, population, area FROM cities"

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM meter_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

ENRICH_READINGS = f"""
WITH r AS ({DECODE_READINGS})
SELECT r.topic, r."partition", r."offset", r.ts, r.city_id, r.value,
       c.name, c.lat, c.lon, c.population, c.area
FROM r JOIN cities AS c USING (city_id)
"""

ENRICHED_WINDOWS = f"""
WITH s AS ({SLIDING_POWER})
SELECT s.timewindow, s.city_id, c.lat, c.lon, c.name, c.area, c.population, s.power
FROM s JOIN cities AS c USING (city_id)
"""

UNKNOWN_CITY_READINGS = f"""
WITH r AS ({DECODE_READINGS})
SELECT city_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(name, ("partition", "offset")) AS payload_name
FROM r WHERE city_id NOT IN (SELECT city_id FROM cities) GROUP BY city_id
"""

SILENT_CITIES = f"""
SELECT city_id, name FROM cities
WHERE city_id NOT IN (SELECT city_id FROM ({DECODE_READINGS}) AS r)
"""

OUTAGE_GAPS = f"""
WITH t AS (SELECT DISTINCT city_id, ts FROM ({DECODE_READINGS}) AS r),
p AS (SELECT *, lag(ts) OVER (PARTITION BY city_id ORDER BY ts) AS prev FROM t)
SELECT city_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) // 1000 AS gap_ms
FROM p WHERE epoch_us(ts) - epoch_us(prev) > 60000000
"""

LATE_READINGS = f"""
WITH r AS ({DECODE_READINGS}),
p AS (SELECT *, max(epoch_ms(ts)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT city_id, count(*) AS late_readings, max(prior - epoch_ms(ts)) AS max_lateness_ms
FROM p WHERE prior - epoch_ms(ts) > 15000 GROUP BY city_id
"""

# One row per message identity with its delivery count and decodability.
IDENTITIES = f"""
SELECT m.topic, m."partition", m."offset", m.rows, m.ts, r.city_id, r.value
FROM (SELECT topic, "partition", "offset", count(*) AS rows, min("timestamp") AS ts
      FROM meter_messages GROUP BY ALL) AS m
LEFT JOIN ({DECODE_READINGS}) AS r USING (topic, "partition", "offset")
"""

VALIDATE_READINGS = f"""
WITH i AS ({IDENTITIES}), ok AS (SELECT * FROM i WHERE city_id IS NOT NULL)
SELECT * FROM (VALUES
  ('out_of_range', (SELECT count(*) FROM ok WHERE value < 0 OR value >= 100)),
  ('unknown_city', (SELECT count(*) FROM ok WHERE city_id NOT IN (SELECT city_id FROM cities))),
  ('redelivered', (SELECT coalesce(sum(rows - 1), 0) FROM ok))) AS t(rule, readings)
"""

READING_RATE = f"""
WITH i AS ({IDENTITIES})
SELECT date_trunc('second', ts) AS second, count(*) AS messages, count(city_id) AS readings,
       CAST(sum(rows - 1) AS BIGINT) AS copies
FROM i GROUP BY ALL
"""

APPROX_TOP_CITIES = f"""
WITH r AS ({DECODE_READINGS})
SELECT city_id, count(*) AS readings FROM r GROUP BY city_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
"""

ATTRIBUTE_DRIFT = f"""
WITH r AS ({DECODE_READINGS}),
j AS (SELECT r.*, (r.name IS NOT DISTINCT FROM c.name AND r.lat IS NOT DISTINCT FROM c.lat
                   AND r.lon IS NOT DISTINCT FROM c.lon AND r.population IS NOT DISTINCT FROM c.population
                   AND r.area IS NOT DISTINCT FROM c.area) AS same
      FROM r JOIN cities AS c USING (city_id))
SELECT city_id, count(*) AS readings, count(*) FILTER (WHERE NOT same) AS differing,
       max(ts) FILTER (WHERE NOT same) AS last_differing_ts
FROM j GROUP BY city_id HAVING count(*) FILTER (WHERE NOT same) > 0
"""

# Name normal form: NFC, edges trimmed, inner white space collapsed, case folded.
NAME_KEY = ("replace(replace(lower(regexp_replace(trim(nfc_normalize({0}), ' ' || chr(9) || chr(10) || chr(13)), "
            "'\\s+', ' ', 'g')), 'ß', 'ss'), 'ẞ', 'ss')")

CITY_MASTER_QUALITY = f"""
WITH k AS (SELECT *, {NAME_KEY.format('name')} AS key FROM cities),
s AS (SELECT key FROM k WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1)
SELECT * FROM (VALUES
  ('null_name', (SELECT count(*) FROM cities WHERE name IS NULL)),
  ('untrimmed_name', (SELECT count(*) FROM cities
                      WHERE name <> trim(name, ' ' || chr(9) || chr(10) || chr(13)))),
  ('null_position', (SELECT count(*) FROM cities WHERE lat IS NULL OR lon IS NULL)),
  ('bad_position', (SELECT count(*) FROM cities WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180)),
  ('null_population', (SELECT count(*) FROM cities WHERE population IS NULL)),
  ('non_positive_population', (SELECT count(*) FROM cities WHERE population <= 0)),
  ('null_area', (SELECT count(*) FROM cities WHERE area IS NULL)),
  ('shared_name', (SELECT count(*) FROM k WHERE key IN (SELECT key FROM s)))) AS t(rule, cities)
"""

FIND_CITY_BY_NAME = f"""
WITH q AS (SELECT '  ' || upper(name) || ' ' AS q FROM cities WHERE name IS NOT NULL
           ORDER BY population DESC NULLS LAST, city_id LIMIT 1)
SELECT city_id, name FROM cities
WHERE name IS NOT NULL AND {NAME_KEY.format('name')} = (SELECT {NAME_KEY.format('q')} FROM q)
"""

POWER_TREND = f"""
WITH cur AS ({UPSERT_BY_KEY}),
s AS (SELECT city_id, count(*) AS points, regr_slope(power, epoch_us(timewindow) / 1e6) AS slope,
             avg(epoch_us(timewindow) / 1e6) AS mx, avg(power) AS my, min(epoch_us(timewindow) / 1e6) AS x0
      FROM cur GROUP BY city_id)
SELECT city_id, points, CASE WHEN points >= 2 THEN slope END AS slope,
       CASE WHEN points >= 2 THEN my - slope * (mx - x0) END AS intercept
FROM s
"""

LATEST_ATTRIBUTES = f"""
WITH cur AS ({UPSERT_BY_KEY}),
a AS (SELECT * FROM power_windows
      QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY written_at DESC, batch_id DESC) = 1)
SELECT cur.city_id, cur.timewindow, a.lat, a.lon, a.name, a.area, a.population, cur.power
FROM cur JOIN a USING (city_id)
"""

# The stored tables hold every distinct write; compaction keeps the live rows.
WRITE_BY_TIME = "SELECT DISTINCT * FROM power_windows"
WRITE_BY_CITY = WRITE_BY_TIME
COMPACT_SERIES = EXPIRE_ROWS

WRITE_LATEST_MARKER = """
SELECT max(timewindow) AS timewindow, batch_id FROM power_windows
WHERE batch_id = (SELECT max(batch_id) FROM power_windows) GROUP BY batch_id
"""

# Streams drained in one micro-batch and closed by the end of input.
STREAM_SLIDING_POWER = f"""
WITH s AS ({SLIDING_POWER})
SELECT * FROM s WHERE timewindow <= (SELECT max(ts) FROM ({DECODE_READINGS}) AS r)
"""

INGEST_READINGS_STREAM = DECODE_READINGS
STREAM_DEDUP_MESSAGES = DEDUP_MESSAGES

STREAM_CITY_STATE = f"""
WITH e AS (SELECT * FROM ({ENRICHED_WINDOWS}) AS w
           WHERE timewindow <= (SELECT max(ts) FROM ({DECODE_READINGS}) AS r))
SELECT city_id, timewindow, power, timewindow = (SELECT max(timewindow) FROM e) AS visible
FROM e QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY timewindow DESC) = 1
"""

# Request log: exact, case-sensitive GET paths; a by-city limit must be one
# optionally signed 32-bit integer after percent-decoding (default 60).
PARSE_API_REQUESTS = r"""
WITH u AS (SELECT DISTINCT request_id, received_at, method, path FROM api_requests),
p AS (SELECT *, regexp_extract(path, '^([^?]*)', 1) AS base,
             CASE WHEN contains(path, '?') THEN regexp_extract(path, '^[^?]*\?(.*)$', 1) END AS q
      FROM u),
l AS (SELECT *, regexp_extract(base, '^/api/by-timestamp/([^/]*)$', 1) AS ts_id,
             regexp_extract(base, '^/api/by-city/([^/]*)$', 1) AS city_text,
             CASE WHEN q IS NULL THEN [] ELSE
               list_filter(string_split(q, '&'), lambda x: starts_with(x, 'limit=') OR x = 'limit') END AS limits
      FROM p),
v AS (SELECT *, len(limits) AS n_limits,
             CASE WHEN len(limits) = 1 THEN url_decode(regexp_replace(limits[1], '^limit=?', '')) END AS lim_text,
             regexp_full_match(ts_id, '[0-9]+') AND TRY_CAST(ts_id AS BIGINT) IS NOT NULL AS ts_ok,
             regexp_full_match(city_text, '[0-9]+') AND TRY_CAST(city_text AS BIGINT) IS NOT NULL AS city_ok
      FROM l),
w AS (SELECT *, CASE WHEN regexp_full_match(lim_text, '[+-]?[0-9]+') THEN TRY_CAST(lim_text AS INTEGER) END AS lim
      FROM v),
r AS (SELECT *, CASE WHEN method <> 'GET' THEN 'other'
                     WHEN base = '/api/recent' THEN 'recent'
                     WHEN base = '/api/most-recent-timestamp' THEN 'most_recent_timestamp'
                     WHEN ts_ok THEN 'by_timestamp'
                     WHEN city_ok AND n_limits = 0 THEN 'by_city'
                     WHEN city_ok AND n_limits = 1 AND lim IS NOT NULL THEN 'by_city'
                     WHEN city_ok THEN 'bad_request'
                     ELSE 'other' END AS route
      FROM w)
SELECT request_id, received_at, route,
       CASE WHEN route = 'by_timestamp' THEN CAST(ts_id AS BIGINT) END AS timestamp_ms,
       CASE WHEN route IN ('by_city', 'bad_request') THEN CAST(city_text AS BIGINT) END AS city_id,
       CASE WHEN route = 'by_city' THEN CASE WHEN n_limits = 0 THEN 60 ELSE lim END END AS row_limit
FROM r
"""

# Master-data lines: exactly six CSV fields in the order id, area, lat, lon,
# name, population; a field is bare or double-quoted with "" for a quote.
_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
_RECORD = "^" + ",".join([f"({_FIELD})"] * 6) + "$"


def _feed_field(i: int) -> str:
    raw = f"regexp_extract(l, '{_RECORD}', {i})"
    return (f"nullif(CASE WHEN starts_with({raw}, '\"') "
            f"THEN replace(regexp_extract({raw}, '^\"(.*)\"$', 1), '\"\"', '\"') ELSE {raw} END, '')")


LOAD_CITY_FEED = f"""
WITH f AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM city_feed),
x AS (SELECT file_name, line_no, regexp_full_match(l, '{_RECORD}') AS six,
             {_feed_field(1)} AS id_t, {_feed_field(2)} AS area_t, {_feed_field(3)} AS lat_t,
             {_feed_field(4)} AS lon_t, {_feed_field(5)} AS name, {_feed_field(6)} AS pop_t
      FROM f)
SELECT file_name, line_no, CAST(id_t AS BIGINT) AS city_id, name, CAST(lat_t AS FLOAT) AS lat,
       CAST(lon_t AS FLOAT) AS lon, CAST(pop_t AS INTEGER) AS population, CAST(area_t AS FLOAT) AS area
FROM x
WHERE six
  AND regexp_full_match(id_t, '[+-]?[0-9]+') AND TRY_CAST(id_t AS BIGINT) IS NOT NULL
  AND (area_t IS NULL OR regexp_full_match(area_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  AND (lat_t IS NULL OR regexp_full_match(lat_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  AND (lon_t IS NULL OR regexp_full_match(lon_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  AND (pop_t IS NULL OR (regexp_full_match(pop_t, '[+-]?[0-9]+') AND TRY_CAST(pop_t AS INTEGER) IS NOT NULL))
"""

REFRESH_CITIES = f"""
WITH g AS ({LOAD_CITY_FEED}),
w AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT coalesce(w.city_id, c.city_id) AS city_id,
       CASE WHEN w.city_id IS NOT NULL THEN w.name ELSE c.name END AS name,
       CASE WHEN w.city_id IS NOT NULL THEN w.lat ELSE c.lat END AS lat,
       CASE WHEN w.city_id IS NOT NULL THEN w.lon ELSE c.lon END AS lon,
       CASE WHEN w.city_id IS NOT NULL THEN w.population ELSE c.population END AS population,
       CASE WHEN w.city_id IS NOT NULL THEN w.area ELSE c.area END AS area
FROM cities AS c FULL OUTER JOIN w USING (city_id)
"""

MAP_LAYER = f"""
SELECT city_id, lat, lon, sqrt(power) * 1500 AS radius,
       format('{{:,.2f}}', round(power, 2)) AS power_label,
       format('{{:,.2f}}', round(CAST(area AS DOUBLE), 2)) AS area_label,
       format('{{:,d}}', population) AS population_label,
       strftime(timewindow AT TIME ZONE 'UTC', '%b %-d, %Y %-I:%M:%S %p') AS time_label
FROM ({LATEST_SNAPSHOT}) AS s
"""

WRITE_LATENCY = """
WITH d AS (SELECT DISTINCT timewindow, city_id, written_at, batch_id FROM power_windows)
SELECT date_trunc('minute', timewindow) AS minute, count(DISTINCT batch_id) AS batches, count(*) AS writes,
       avg(epoch_us(written_at) // 1000 - epoch_us(timewindow) // 1000) AS avg_delay_ms,
       max(epoch_us(written_at) // 1000 - epoch_us(timewindow) // 1000) AS max_delay_ms
FROM d GROUP BY ALL
"""

LATE_CORRECTIONS = """
WITH d AS (SELECT DISTINCT timewindow, city_id, power, written_at, batch_id FROM power_windows),
k AS (SELECT timewindow, city_id, count(*) AS writes,
             arg_min(power, (written_at, batch_id, power)) AS first_power,
             arg_max(power, (written_at, batch_id, power)) AS final_power,
             arg_max(batch_id, (written_at, batch_id, power)) - arg_min(batch_id, (written_at, batch_id, power))
               AS batches_later
      FROM d GROUP BY ALL)
SELECT timewindow, city_id, writes, first_power, final_power, final_power - first_power AS correction,
       batches_later
FROM k WHERE writes > 1
"""

REQUEST_MIX = f"""
SELECT date_trunc('minute', received_at) AS minute, route, count(*) AS requests
FROM ({PARSE_API_REQUESTS}) AS p GROUP BY ALL
"""

APPROX_DISTINCT_CITIES = f"""
SELECT date_trunc('minute', ts) AS minute, count(DISTINCT city_id) AS cities
FROM ({DECODE_READINGS}) AS r GROUP BY ALL
"""

# Exact lower quantiles; the sketch returns the same values while a city has
# fewer rows than the sketch's accuracy (10,000).
APPROX_POWER_QUANTILES = f"""
WITH cur AS ({UPSERT_BY_KEY})
SELECT city_id, quantile_disc(power, 0.5) AS p50, quantile_disc(power, 0.95) AS p95 FROM cur GROUP BY city_id
"""

FORECAST_CITY_POWER = f"""
WITH cur AS (
    SELECT timewindow, city_id, power FROM ({UPSERT_BY_KEY}) UNION ALL
    SELECT timewindow, city_id, power FROM ({SLIDING_POWER})
    WHERE timewindow > (SELECT max(timewindow) FROM power_windows) AND timewindow <= (SELECT max("timestamp") FROM meter_messages)
      AND timewindow - INTERVAL 15 SECOND >= (SELECT min("timestamp") FROM meter_messages)),
recent AS (SELECT *, max(timewindow) OVER (PARTITION BY city_id) AS last FROM cur
           QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY timewindow DESC) <= 60),
fit AS (SELECT city_id, count(*) AS points,
               regr_slope(power, (epoch_us(timewindow) - epoch_us(last)) / 1e6) AS slope,
               avg((epoch_us(timewindow) - epoch_us(last)) / 1e6) AS mx, avg(power) AS my, max(last) AS last
        FROM recent GROUP BY city_id)
SELECT city_id, last + k * INTERVAL 1 SECOND AS timewindow,
       CASE WHEN points < 2 THEN my ELSE my + slope * (k - mx) END AS predicted_power,
       CAST(points AS INTEGER) AS points
FROM fit, range(1, 6) AS g(k)
"""

# Drained in one micro-batch (id 0), which emits every window that its own
# readings close, stamped with the newest window time it wrote.
POWER_WINDOW_JOB = f"""
WITH e AS (SELECT * FROM ({ENRICHED_WINDOWS}) AS w
           WHERE timewindow <= (SELECT max(ts) FROM ({DECODE_READINGS}) AS r))
SELECT timewindow, city_id, lat, lon, name, area, population, power,
       (SELECT max(timewindow) FROM e) AS written_at, CAST(0 AS BIGINT) AS batch_id
FROM e
"""

# Messages that DECODE_READINGS leaves out although their numbers are only quoted.
SALVAGE_READINGS = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM meter_messages),
t AS (SELECT *, trim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt LIKE '{%}' AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM t),
n AS (SELECT *, trim(json_extract_string(js, '$.id'), ' ' || chr(9) || chr(10) || chr(13)) AS id,
             trim(json_extract_string(js, '$.powerConsumptionDiff'), ' ' || chr(9) || chr(10) || chr(13)) AS kw
      FROM j
      WHERE json_type(js, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        AND json_type(js, '$.powerConsumptionDiff') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
        AND 'VARCHAR' IN (json_type(js, '$.id'), json_type(js, '$.powerConsumptionDiff')))
SELECT topic, "partition", "offset", ts, CAST(id AS BIGINT) AS city_id, CAST(kw AS DOUBLE) AS value,
       CASE WHEN json_type(js, '$.name') = 'VARCHAR' THEN json_extract_string(js, '$.name') END AS name,
       CASE WHEN json_type(js, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.lat') AS FLOAT) END AS lat,
       CASE WHEN json_type(js, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.lon') AS FLOAT) END AS lon,
       CASE WHEN json_type(js, '$.population') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.population') AS INTEGER) END AS population,
       CASE WHEN json_type(js, '$.area') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.area') AS FLOAT) END AS area
FROM n
WHERE regexp_full_match(id, '-?(0|[1-9][0-9]*)') AND TRY_CAST(id AS BIGINT) IS NOT NULL
  AND regexp_full_match(kw, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
"""

# Rows of the same window within 25 km, by the spherical law of cosines or at the same place.
REGIONAL_POWER = f"""
WITH current AS ({UPSERT_BY_KEY}),
near AS (
    SELECT a.timewindow, a.city_id, count(*) AS nearby_cities, sum(b.power) AS nearby_power
    FROM current a JOIN current b ON a.timewindow = b.timewindow AND a.lat + a.lon + b.lat + b.lon IS NOT NULL AND ((a.lat = b.lat AND a.lon = b.lon) OR
        6371 * acos(greatest(-1, least(1, sin(radians(a.lat::DOUBLE)) * sin(radians(b.lat::DOUBLE)) + cos(radians(a.lat::DOUBLE))
        * cos(radians(b.lat::DOUBLE)) * cos(radians(a.lon::DOUBLE - b.lon::DOUBLE))))) <= 25)
    GROUP BY ALL)
SELECT c.timewindow, c.city_id, c.power, n.nearby_cities, n.nearby_power
FROM current c LEFT JOIN near n USING (timewindow, city_id)
"""

# Runs of windows whose power is over twice the mean of the city's 60 rows before.
STREAM_POWER_ALERTS = f"""
WITH sums AS ({STREAM_SLIDING_POWER}),
usual AS (SELECT *, avg(power) OVER earlier AS mean, count(*) OVER earlier AS n FROM sums
          WINDOW earlier AS (PARTITION BY city_id ORDER BY timewindow ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)),
high AS (SELECT *, epoch_us(timewindow) // 1000000 - row_number() OVER (PARTITION BY city_id ORDER BY timewindow) AS run
         FROM usual WHERE n = 60 AND power > 2 * mean + 0.0001),
alerts AS (SELECT city_id, min(timewindow) AS raised_at, max(timewindow) + INTERVAL 1 SECOND AS ends, max(power) AS peak_power, count(*) AS windows
           FROM high GROUP BY city_id, run)
SELECT city_id, raised_at, CASE WHEN ends <= (SELECT max(ts) FROM ({DECODE_READINGS})) THEN ends END AS cleared_at, peak_power, windows
FROM alerts
"""
