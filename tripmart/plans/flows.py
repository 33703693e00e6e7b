"""Zone importance in the trip flow graph: the stationary score of a damped random walk
over pickup-to-drop-off trips (PageRank with uniform teleport and dangling-node mass).

Nodes are location keys and edge weights are fact-row counts per (pickup, drop-off)
pair, so the graph is bounded by the number of zone pairs, not by the trips. Power
iteration runs as DataFrame joins and aggregations over that edge table: each step
spreads every node's score along its out-edges, sends the score of nodes without
out-edges evenly to all nodes, and adds the teleport share. The L1 error after k steps
is at most 2 * damping**k, so a fixed step count gives a known precision; lineage is cut
by a checkpoint every few steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.keys import materialize


def flow_edges(fact: DataFrame) -> DataFrame:
    """(src, dst, w): fact rows per pickup and drop-off location key, self-loops kept."""
    return fact.groupBy(F.col("pickup_location_key").alias("src"), F.col("dropoff_location_key").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def zone_flow_rank(fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, checkpoint_every: int = 10) -> DataFrame:
    """location_id, score (summing to 1) and rank_position (1 + nodes scoring strictly higher)."""
    edges = materialize(flow_edges(fact))
    nodes = materialize(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out"))
    # Transition probabilities; nodes without out-edges get a single edge to the
    # marker NULL, whose collected mass is spread evenly over all nodes.
    moves = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    dangling = nodes.join(out_weight, nodes["node"] == out_weight["src"], "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast(edges.schema["dst"].dataType).alias("dst"), F.lit(1.0).alias("p")
    )
    moves = materialize(moves.unionByName(dangling))
    steps = max(1, math.ceil(math.log(tolerance / 2) / math.log(damping)))
    zero = nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("inflow"))
    everything = Window.partitionBy()
    score = nodes.select("node", F.lit(1.0 / n).alias("score"))
    for step in range(1, steps + 1):
        # One reference to the previous scores per step keeps the plan linear in steps.
        sent = score.join(F.broadcast(moves), score["node"] == moves["src"]).select(
            "dst", (F.col("score") * F.col("p")).alias("inflow")
        )
        # Every node gets a row (zero-padded); the NULL row holds the dangling mass,
        # read by a window over these at most N + 1 rows.
        totals = sent.unionByName(zero).groupBy("dst").agg(F.sum("inflow").alias("inflow"))
        lost = F.coalesce(F.sum(F.when(F.col("dst").isNull(), F.col("inflow"))).over(everything), F.lit(0.0))
        score = totals.select("dst", "inflow", lost.alias("lost")).where(F.col("dst").isNotNull()).select(
            F.col("dst").alias("node"),
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("inflow") + F.col("lost") / F.lit(n))).alias("score"),
        )
        if step % checkpoint_every == 0:
            score = materialize(score)
    higher = Window.orderBy(F.col("score").desc())
    return score.select(
        F.col("node").cast("int").alias("location_id"),
        "score",
        F.rank().over(higher).cast("int").alias("rank_position"),
    )
