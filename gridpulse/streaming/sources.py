"""Message streams: a broker topic, or a folder of message files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse import schemas


def message_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                   pattern: str | None = None, options: dict | None = None,
                   parallelism: int | None = None) -> DataFrame:
    """A stream of broker messages with the columns of ``schemas.MESSAGE``.

    ``fmt='kafka'`` subscribes to the topic named by ``location`` (broker
    options go in ``options``); any file format reads the file ``location``, or
    the new files of the folder of that name (optionally only names matching
    ``pattern``).  A micro-batch takes all files that are there, unless
    ``options`` limit their number.  A file is read by
    one task, so file streams are spread round-robin over ``parallelism``
    tasks (default: the cluster's task slots) before the per-row decoding.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", location)
        return reader.options(**opts).load().select(*schemas.MESSAGE_COLUMNS)
    reader = spark.readStream.format(fmt).schema(schemas.MESSAGE).options(**opts)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    location = location.rstrip("/")
    # as a pattern, the location may be a single file as well as a folder
    stream = reader.load(f"{location[:-1]}[{location[-1]}]").select(*schemas.MESSAGE_COLUMNS)
    slots = parallelism or spark.sparkContext.defaultParallelism
    return stream.repartition(slots) if slots > 1 else stream
