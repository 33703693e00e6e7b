"""Text clean-up for the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(c: Column) -> Column:
    """Remove every leading and every trailing double quote; nothing else changes.

    White space is not trimmed, so a value ending in a quote followed by a space keeps
    that quote. A value made only of quotes becomes the empty string; NULL stays NULL.
    """
    return F.btrim(c, F.lit('"'))
