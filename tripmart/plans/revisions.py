"""What a delivery that is published again changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.keys import together
from tripmart.schemas import DELIVERY_KEYS


def delivery_revisions(landed: DataFrame, republished: DataFrame) -> DataFrame:
    """Each distinct row that the two versions of a delivery hold in different numbers.

    Trips have no id, so rows are compared whole, repeats counted: `change` is `added` or `removed`
    and `copies` says how many times. A changed trip is one removal and one addition. Both versions
    are counted in one pass.
    """
    keys = [name for name, _ in DELIVERY_KEYS]
    trip = [c for c in landed.columns if c not in keys]
    steps = landed.withColumn("step", F.lit(-1)).unionByName(republished.withColumn("step", F.lit(1)))
    changed = together(steps, [*keys, *trip]).groupBy(*keys, *trip).agg(F.sum("step").alias("difference")).where("difference <> 0")
    change = F.when(F.col("difference") > 0, "added").otherwise("removed").alias("change")
    return changed.select(*keys, change, F.abs("difference").alias("copies"), *trip)
