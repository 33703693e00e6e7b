"""The fifteen validity rules that decide whether a unified trip is kept.

Rules 1-13 fail on NULL input; rules 14 and 15 accept NULL. Comparisons follow Spark's
floating-point order, in which NaN is larger than every number, so NaN passes every
"greater than" rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _over(name: str, least: Column) -> Column:
    """A measure that is given and NaN or meets `least`.

    Parquet statistics ignore NaN, so a bare comparison that reaches the reader would skip row
    groups in which only NaN passes. The test for NaN keeps the comparison out of the reader;
    the test for NULL still gets there.
    """
    return F.col(name).isNotNull() & (least | F.isnan(name))


def _positive(name: str) -> Column:
    return _over(name, F.col(name) > 0)


def _not_negative(name: str) -> Column:
    return _over(name, F.col(name) >= 0)


def _raw_rules() -> list[tuple[int, Column]]:
    c = F.col
    raw = [
        (1, c("vendor_id").isin(1, 2)),
        (2, c("trip_duration_seconds") > 0),
        (3, _positive("trip_distance_in_miles")),
        (4, c("ratecode_id").isin(1, 2, 3, 4, 5, 6)),
        (5, c("payment_type").isin(1, 2, 3, 4, 5, 6)),
        (6, c("passenger_count") > 0),
        (7, _positive("fare_amount")),
        (8, _not_negative("misc_charges")),
        (9, _not_negative("mta_tax")),
        (10, _not_negative("improvement_surcharge")),
        (11, _not_negative("tip_amount")),
        (12, _not_negative("tolls_amount")),
        (13, _positive("total_amount")),
        (14, _not_negative("congestion_surcharge") | c("congestion_surcharge").isNull()),
        (15, _not_negative("airport_fee") | c("airport_fee").isNull()),
    ]
    return raw


def rules() -> list[tuple[int, Column]]:
    """(rule number, predicate) pairs; a predicate is TRUE exactly when the rule holds.

    A NULL comparison is "not true": the rule fails, so each predicate is never NULL.
    """
    return [(n, F.coalesce(p, F.lit(False))) for n, p in _raw_rules()]


def passes_all() -> Column:
    """A filter that keeps exactly the rows for which every rule holds.

    The plain predicates are ANDed: a filter drops NULL as it drops FALSE, and tests of codes
    and for NULL are pushed into the Parquet reader.
    """
    expr = None
    for _, p in _raw_rules():
        expr = p if expr is None else expr & p
    return expr


def failed_rules() -> Column:
    """Ascending array of the numbers of the rules a row fails; empty when it passes."""
    return F.array_compact(F.array(*[F.when(~p, F.lit(n)) for n, p in rules()]))
