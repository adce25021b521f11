"""Explicit schemas of every table the library reads or writes.

Nothing is inferred: messages, payloads, CSV lines and stored tables are
all bound to these types by column name.
"""

from pyspark.sql import types as T

# A city of the master data, in table order.
CITY = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("area", T.FloatType()),
])
CITY_COLUMNS = [f.name for f in CITY.fields]
ATTRIBUTES = ["name", "lat", "lon", "population", "area"]

# Field order of a line of the master-data CSV files: id first, then the
# other columns alphabetically, as the bulk loader of the original store
# expected them.
CITY_FILE_ORDER = ["city_id", "area", "lat", "lon", "name", "population"]

# A raw line of a master-data file.
CITY_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# A message as the broker delivers it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]
MESSAGE_ID = ["topic", "partition", "offset"]

# The JSON payload of a reading: the city's id and attributes as the
# producer knew them, and one reading in kW.
PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("area", T.FloatType()),
    T.StructField("powerConsumptionDiff", T.DoubleType()),
])

# A decoded reading, placed in time by the message timestamp.
READING = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("area", T.FloatType()),
])
READING_COLUMNS = [f.name for f in READING.fields]

# A stored window row, the eight columns of the result plus write stamps.
WINDOW_ROW = ["timewindow", "city_id", "lat", "lon", "name", "area", "population", "power"]
STORED_WINDOW = T.StructType([
    T.StructField("timewindow", T.TimestampType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("name", T.StringType()),
    T.StructField("area", T.FloatType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
STORED_COLUMNS = [f.name for f in STORED_WINDOW.fields]
WINDOW_KEY = ["timewindow", "city_id"]

# A write of the one-row progress marker.
MARK = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("timewindow", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])

# A logged request of the lookup service.
API_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

# Nested document shapes returned by the lookup service.
DOC_CITY = T.StructType([
    T.StructField("cityId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("area", T.FloatType()),
])
