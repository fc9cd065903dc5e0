"""The declared device-type domain of impressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three device types an impression may have, and the declared default.
DEVICE_TYPES = ("mobile", "desktop", "tablet")
DEFAULT_DEVICE = "desktop"


def normalized_device(col: Column | str = "device_type") -> Column:
    """Trimmed, lower-cased device type; NULL becomes the default.

    Values outside the domain stay as normalized text, so callers can keep or
    drop them with :func:`in_domain`.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.trim(c)), F.lit(DEFAULT_DEVICE))


def in_domain(col: Column | str = "device_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*DEVICE_TYPES)


def stored_in_domain(col: Column | str = "device_type") -> Column:
    """True when the stored text is exactly a domain value (case and spaces matter)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*DEVICE_TYPES), F.lit(False))


def add_default_column(df: DataFrame, name: str = "device_type", default: str = DEFAULT_DEVICE) -> DataFrame:
    """Fill NULLs of ``name`` with ``default``, adding the column when it is missing.

    Other values are kept exactly as stored.
    """
    if name in df.columns:
        return df.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return df.withColumn(name, F.lit(default))


def check_domain(df: DataFrame, name: str = "device_type") -> Column:
    """Column that raises on a value outside the stored domain, for strict pipelines."""
    c = F.col(name)
    return F.when(stored_in_domain(c), c).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} outside {DEVICE_TYPES}: "), F.coalesce(c, F.lit("NULL"))))
    )
