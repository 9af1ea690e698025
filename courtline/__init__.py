"""courtline: tennis results to clean player, tournament and match tables, on Spark.

Raw result lines (from Parquet or from directories of CSV files with differing
headers) become three stored tables.  Loads are idempotent: a key already
stored is never written again, the first valid row of a key in load order wins,
and surrogate ids continue the stored sequence densely.
"""

__version__ = "0.1.0"
