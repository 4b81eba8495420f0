"""Iterative graph operators on DataFrames: components, parent walks, PageRank.

Each round is a few joins and aggregates; the driver only loops over rounds
and reads one small convergence figure per round.  Intermediate results are
checkpointed to the session's checkpoint folder (``spark.checkpoint.dir``),
which cuts the growing lineage and lets a lost executor's work be recovered
from the last round instead of from the start.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

MAX_ROUNDS = 200


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_edges(edges: DataFrame) -> DataFrame:
    """(a, b) in both directions, without self-loops or repeats."""
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a <> b")
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).dropDuplicates()


def connected_components(nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component): component = smallest node id reachable from the node.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` (direction ignored;
    endpoints must be nodes).  Min-label propagation with pointer jumping:
    every round each node takes the smallest label among itself and its
    neighbours, then the label of its label.  Labels only decrease and stay
    inside the component, so the fixed point is the component minimum.
    """
    e = _cut(undirected_edges(edges))
    labels = _cut(nodes.select("id", F.col("id").alias("label")).dropDuplicates(["id"]))
    for _ in range(max_rounds):
        neighbour_min = (e.join(labels.select(F.col("id").alias("b"), F.col("label").alias("nb")),
                                "b")
                         .groupBy("a").agg(F.min("nb").alias("nb")))
        step = (labels.join(neighbour_min, labels.id == neighbour_min.a, "left")
                .select("id", F.least("label", F.coalesce("nb", "label")).alias("label")))
        jumped = (step.alias("s")
                  .join(step.select(F.col("id").alias("label"), F.col("label").alias("ll")),
                        "label", "left")
                  .select("id", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _rounds_for(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2))) + 1)


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` links to the end: (id, root, depth).

    ``links`` has one row per node: ``id`` and ``parent`` (NULL, unknown or
    equal to ``id`` ends the walk).  When a walk enters a cycle, the root is
    the cycle's smallest id and the depth counts the steps until the walk
    first reaches it.

    Pointer doubling: after k rounds each node points 2^k steps ahead.
    First, with ``log2(n) + 1`` rounds, every walk that never ends sits on
    its cycle, and the minimum id seen over a full turn is the cycle's
    smallest id; that node is made a root, which turns every cycle into a
    tree.  Then doubling again gives each node its root and its depth.
    """
    ids = links.select("id")
    start = (links.join(ids.select(F.col("id").alias("parent"), F.lit(True).alias("_known")),
                        "parent", "left")
             .select("id", F.when(F.col("_known") & (F.col("parent") != F.col("id")),
                                  F.col("parent")).otherwise(F.col("id")).alias("next")))
    start = _cut(start)
    n = start.count()
    rounds = _rounds_for(n)

    # Phase 1: where does each walk stand after >= n steps, and the smallest
    # id it saw on the way.
    walk = start.select("id", "next", F.least("id", "next").alias("low"))
    for i in range(rounds):
        ahead = walk.select(F.col("id").alias("next"), F.col("next").alias("next2"),
                            F.col("low").alias("low2"))
        walk = (walk.join(ahead, "next")
                .select("id", F.col("next2").alias("next"), F.least("low", "low2").alias("low")))
        if i % 3 == 2:
            walk = _cut(walk)
    walk = _cut(walk)
    # A walk that ends stands on a node pointing to itself; otherwise it
    # stands on a cycle whose nodes all saw the cycle minimum.
    standing = walk.join(start.select(F.col("id").alias("next"), F.col("next").alias("nn")),
                         "next")
    on_cycle = standing.where(F.col("next") != F.col("nn"))
    cycle_mins = (on_cycle.join(walk.select(F.col("id").alias("next"),
                                            F.col("low").alias("cycle_min")), "next")
                  .select(F.col("cycle_min").alias("id")).dropDuplicates()
                  .withColumn("_cut", F.lit(True)))

    # Phase 2: cut every cycle at its minimum, then double with depths.
    tree = (start.join(cycle_mins, "id", "left")
            .select("id", F.when(F.col("_cut"), F.col("id")).otherwise(F.col("next"))
                    .alias("next")))
    tree = tree.withColumn("depth", (F.col("next") != F.col("id")).cast("bigint"))
    tree = _cut(tree)
    for i in range(rounds):
        ahead = tree.select(F.col("id").alias("next"), F.col("next").alias("next2"),
                            F.col("depth").alias("depth2"))
        tree = (tree.join(ahead, "next")
                .select("id", F.col("next2").alias("next"),
                        (F.col("depth") + F.col("depth2")).alias("depth")))
        tree = _cut(tree)
        moving = (tree.join(start.select(F.col("id").alias("next"), F.col("next").alias("nn")),
                            "next")
                  .join(cycle_mins.select(F.col("id").alias("next"), "_cut"), "next", "left")
                  .where((F.col("nn") != F.col("next")) & F.col("_cut").isNull())
                  .limit(1).count())
        if moving == 0:
            break
    return tree.select("id", F.col("next").alias("root"), "depth")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """(id, rank): PageRank with uniform teleport and dangling mass spread uniformly.

    ``nodes`` has ``id``; ``edges`` has distinct ``src``, ``dst`` (no
    self-links, endpoints are nodes).  The fixed point satisfies
    ``r = c + d * M r`` with one scalar ``c`` for every node (teleport plus
    the uniformly spread dangling mass), so ``r = y / sum(y)`` where
    ``y = 1 + d * M y``.  ``y`` is 1 for nodes nobody links to, so only
    nodes with incoming links are iterated.  Iteration stops when the L1
    change of ``y / sum(y)`` falls below ``tol / 10``; ranks sum to 1.
    """
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    e = _cut(edges.join(out_deg, "src")
             .select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w")))
    targets = _cut(e.select(F.col("dst").alias("id")).dropDuplicates())
    n = nodes.count()
    n_targets = targets.count()
    y = targets.withColumn("y", F.lit(1.0))
    total = float(n)
    for _ in range(max_rounds):
        inflow = (e.join(y.select(F.col("id").alias("src"), "y"), "src", "left")
                  .groupBy(F.col("dst").alias("id"))
                  .agg(F.sum(F.col("w") * F.coalesce("y", F.lit(1.0))).alias("inflow")))
        y_new = _cut(inflow.select("id", (F.lit(1.0) + F.col("inflow")).alias("y")))
        row = (y_new.join(y.withColumnRenamed("y", "y_old"), "id")
               .agg(F.sum("y").alias("s"), F.sum(F.abs(F.col("y") - F.col("y_old"))).alias("d"))
               .first())
        y = y_new
        total = float(n - n_targets) + (row["s"] or 0.0)
        if (row["d"] or 0.0) / total < tol / 10:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    return (nodes.select("id").join(y, "id", "left")
            .select("id", (F.coalesce("y", F.lit(1.0)) / F.lit(total)).alias("rank")))
