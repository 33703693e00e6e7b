"""Lookup joins whose broadcast is decided by a checked size.

A dimension is broadcast only after counting it: small dimensions (codes, dates, zones,
whole-second clock times) are shipped to every task and the large side is never
shuffled; a dimension above the limit falls back to a shuffled join chosen by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the dimension has at most `limit` rows (reads at most limit+1 rows)."""
    return dim.limit(limit + 1).count() <= limit


def lookup(big: DataFrame, dim: DataFrame, on: Column | str | list, how: str = "inner", small: bool | None = None) -> DataFrame:
    """Join a large DataFrame to a dimension, broadcasting it when its size allows.

    Pass small=True only for a dimension whose size is bounded by construction.
    """
    if small is None:
        small = fits_broadcast(dim)
    return big.join(F.broadcast(dim) if small else dim, on, how)
