"""Surrogate keys: ordered keys are dense and in order, row keys are dense and unique."""

import random

from pyspark.sql import functions as F

from tripmart.operators.keys import code_bucket, materialize, ordered_key, row_key
from tripmart.plans import quality


def test_ordered_key_matches_a_global_ranking(spark):
    rng = random.Random(5)
    values = sorted({rng.randrange(-10**9, 10**9) for _ in range(3000)} | {None}, key=lambda v: (v is None, v))
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    keyed = ordered_key(df, "v", "k", code_bucket(F.col("v"))).collect()
    got = sorted(keyed, key=lambda r: r.k)
    assert [r.k for r in got] == list(range(1, len(values) + 1))
    assert [r.v for r in got] == values


def test_row_key_is_dense_over_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("x")).repartition(13)
    keys = [r.trip_key for r in row_key(df, "trip_key").collect()]
    assert sorted(keys) == list(range(1, 5001))
    assert row_key(df.where("x < 0"), "trip_key").count() == 0


def test_small_tables_are_materialized_in_one_partition(spark):
    fixed = materialize(spark.range(100).repartition(20))
    assert fixed.count() == 100
    assert fixed.rdd.getNumPartitions() == 1


def test_keys_in_place_are_counted_once_in_few_rows(spark):
    keys = spark.range(1, 1001).where("id NOT IN (5, 64)").union(spark.range(990, 1010)).union(spark.sql("SELECT explode(array(NULL, -1, 0, 63L))"))
    found = quality.keys_in_place(keys, "id", 1000)
    assert found.agg(F.sum(F.bit_count("bits"))).first()[0] == 998
    assert found.count() == 16
