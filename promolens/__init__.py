"""Promotion performance analytics on Spark.

Loads daily offer exports (a Parquet table of raw export rows, or the raw
lines of delivered CSV files), cleans and conforms them, rolls them up into
daily facts per offer and compares any period with the equally long period
just before it.  Every job is a lazy DataFrame plan; nothing is collected to
the driver except a handful of scalar bounds.
"""

__version__ = "0.1.0"
