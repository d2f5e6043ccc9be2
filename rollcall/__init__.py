"""rollcall: reconcile rosters of user accounts against an identity directory on Spark.

The library is a set of functions from DataFrames to DataFrames (``operators``), readers for the
raw inputs (``sources``), column expressions (``functions``), writers for the stored tables
(``sinks``), Structured Streaming jobs (``streaming``) and composed jobs that read a folder of
tables and return a result (``plans``).
"""

__version__ = "0.1.0"
