"""Parsing of raw code fields and the labels of published codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from tripmart.schemas import PAYMENT_LABELS, RATECODE_LABELS, TRIP_TYPE_LABELS, VENDOR_NAMES

# Flag spellings, compared after trimming white space and lower-casing.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def parse_flag(c: Column) -> Column:
    """Boolean from a text flag; unknown spellings, the empty string included, give NULL."""
    word = F.lower(F.trim(c.cast("string")))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def to_int(c: Column, stored: DataType) -> Column:
    """Integer from a stored number; floating values are rounded half away from zero."""
    if isinstance(stored, FractionalType):
        return F.round(c, 0).cast("int")
    return c.cast("int")


def label(c: Column, labels: dict[int, str]) -> Column:
    """Label of a code from a fixed mapping; unmapped codes and NULL give NULL."""
    expr = None
    for code, text in labels.items():
        expr = F.when(c == code, text) if expr is None else expr.when(c == code, text)
    return expr.otherwise(F.lit(None).cast("string"))


def vendor_name(c: Column) -> Column:
    return label(c, VENDOR_NAMES)


def payment_desc(c: Column) -> Column:
    return label(c, PAYMENT_LABELS)


def ratecode_label(c: Column) -> Column:
    return label(c, RATECODE_LABELS)


def trip_type_label(c: Column) -> Column:
    return label(c, TRIP_TYPE_LABELS)
