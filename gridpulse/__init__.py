"""gridpulse: sliding-window analytics on keyed meter readings, built on Spark.

Readings of power consumption per city arrive as broker messages.  The
library decodes them, sums them per city over sliding windows, stores the
window rows in a by-time and a by-city layout with a progress marker, and
answers the lookups a dashboard needs (latest snapshot, point in time,
recent history) as flat tables or nested documents.  The same DataFrame
operators serve batch jobs and Structured Streaming queries.
"""

__all__ = ["config", "schemas"]
