"""String helpers that behave like Python's ``str.strip`` rather than SQL ``trim``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs included (SQL ``trim`` keeps tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def upper_strip(col: Column | str) -> Column:
    return F.upper(strip(col))


def nan_to_null(col: Column | str) -> Column:
    """Vendors send NaN for a missing number; treat it as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def pad5(col: Column) -> Column:
    """Left-pad with zeros to five characters without ever truncating (``lpad`` truncates)."""
    return F.when(F.length(col) >= 5, col).otherwise(F.lpad(col, 5, "0"))
