"""equisieve: market-data preparation and equity screening on Spark.

Every public function takes and returns Spark DataFrames (or writes a table),
so jobs chain with ``DataFrame.transform`` and run across the whole market at
once. See README.md for the list of jobs.
"""

__all__ = ["session"]
