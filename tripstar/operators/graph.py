"""Graph algorithms over edge DataFrames: weighted PageRank and connected components.

Both iterate with joins and aggregations on Spark until nothing changes, never collecting
the graph. The state is checkpointed to the session's reliable checkpoint folder, which cuts
the lineage: plans stay small, and a lost executor recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.setops import union_distinct
from tripstar.session import ensure_checkpoint_dir


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, block: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight) rows.

    rank(v) = (1-d)/N + d * (sum over u of rank(u) * w(u,v) / W(u) + dangling mass / N),
    where W(u) is u's outgoing weight and the rank of nodes without outgoing edges is
    spread evenly. Returns (node, rank), ranks summing to 1.

    Teleports and the dangling mass give every node the same amount, so the ranks are
    proportional to the solution x of x(v) = 1 + d * sum over u of x(u) * w(u,v) / W(u).
    Each step towards x is one join and one aggregation; `block` steps run per checkpoint,
    until the relative change of a block is below tol.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    nodes = union_distinct(links, ["src", "dst"], "node").checkpoint()
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("_w"))
    real = links.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    # a self link of no weight gives every node a row in every step
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    transitions = real.unionByName(selves).checkpoint()

    def step(x: DataFrame) -> DataFrame:
        flow = transitions.join(x, transitions["src"] == x["node"])
        return flow.groupBy(F.col("dst").alias("node")).agg((F.sum(F.col("p") * F.col("x")) * damping + 1.0).alias("x"))

    x = nodes.withColumn("x", F.lit(1.0))
    while True:
        after = x
        for _ in range(block):
            after = step(after)
        after = after.checkpoint()
        moved = after.join(x.withColumnRenamed("x", "_old"), "node").agg(
            F.sum("x").alias("total"), F.sum(F.abs(F.col("x") - F.col("_old"))).alias("change")
        )
        total, change = moved.first()
        x = after
        if total is None or change <= tol * total:
            return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) rows.

    Returns (node, component), the component being the smallest node id in it.

    Links are rewired in turns: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. The links never grow in number, and each component
    ends as a star around its smallest node after about log(n) rounds, long chains included.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = union_distinct(edges, ["src", "dst"], "node")
    high, low = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near")
    links = edges.where(F.col("src") != F.col("dst")).select(high, low).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("_m"))
        larger = (
            both.where(F.col("near") > F.col("node"))
            .join(least, "node")
            .select(F.col("near").alias("node"), F.least("node", "_m").alias("near"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("near").alias("_m"))
        smaller = larger.join(least, "node").where(F.col("near") != F.col("_m"))
        links = (
            smaller.select(F.col("near").alias("node"), F.col("_m").alias("near"))
            .unionByName(least.select("node", F.col("_m").alias("near")))
            .distinct()
            .checkpoint()
        )
        digest = F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
        before, state = state, links.agg(F.count(F.lit(1)), digest).first()
        if state == before:
            break
    return nodes.join(links, "node", "left").select("node", F.coalesce("near", "node").alias("component"))
