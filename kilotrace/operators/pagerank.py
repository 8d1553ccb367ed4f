"""Weighted PageRank as a chain of joins and sums."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kilotrace.operators.joins import lookup_join
from kilotrace.sources.scratch import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The ``score`` of each ``node`` of the edges (``source``, ``target``, ``weight``), starting from 1/n.

    Also returns each node's ``out_weight`` and ``in_weight``. A node without outgoing edges passes its
    score to all nodes equally. The summed score of such nodes is kept as one more row, the *pool*, whose
    node is null and whose edges update it like any other. An iteration is then a single join and sum,
    with no action in between.
    """
    edges = checkpoint(edges)
    nodes = checkpoint(
        edges.selectExpr(
            "stack(2, source, weight, weight * 0, target, weight * 0, weight) AS (node, sent, got)"
        )
        .groupBy("node")
        .agg(expr("sum(sent) AS out_weight"), expr("sum(got) AS in_weight"))
    )
    count, dead_ends = nodes.selectExpr("count(*)", "count_if(out_weight = 0)").first()
    if count == 0:
        return nodes.withColumn("score", lit(0.0))

    transfers = checkpoint(_build_transitions(edges, nodes, count))
    uniform = f"IF(node IS NULL, {dead_ends / count}D, {1 / count}D)"
    scores = transfers.select("node").distinct().withColumn("score", expr(uniform))
    updated = expr(
        f"{1 - damping}D * {uniform} + {damping}D * sum(share * score) AS score"
    )
    for iteration in range(1, iterations + 1):
        passed = lookup_join(
            transfers, scores.withColumnRenamed("node", "source"), ["source"]
        )
        scores = passed.groupBy("node").agg(updated)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node")


def _build_transitions(edges: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """The ``share`` of its score that each ``source`` passes to each ``node``, the pool included."""
    senders = nodes.selectExpr("node AS source", "out_weight")
    along_edges = lookup_join(edges, senders, ["source"]).selectExpr(
        "source", "target AS node", "weight / out_weight AS share"
    )
    from_pool = nodes.selectExpr("NULL AS source", "node", f"{1 / count}D AS share")
    # Whatever reaches a dead end also reaches the pool. The pool always feeds itself, so its row never vanishes.
    return (
        lookup_join(along_edges.union(from_pool), nodes, ["node"])
        .selectExpr(
            "source",
            "stack(2, node, share, NULL, IF(out_weight = 0, share, 0)) AS (node, share)",
        )
        .filter("share > 0 OR source IS NULL")
        .groupBy("source", "node")
        .agg(expr("sum(share) AS share"))
    )
