"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
tables, reads what it needs, and returns its result as a DataFrame.

Parameters that a caller would normally pass (a moment, a city, a window
time) default to values derived from the data itself, so every job runs
over the whole tables as given.
"""
