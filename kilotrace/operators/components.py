"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kilotrace.operators.joins import lookup_join
from kilotrace.sources.scratch import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node by an edge (``source``, ``target``).

    Each component is labelled with one of its nodes. Randomised contraction (Bögeholz, Brand and
    Todor, 2020) runs until no edges remain: each node merges into the neighbour with the lowest hash.
    Every iteration removes a constant fraction of the nodes regardless of graph topology, so even a
    long chain takes a logarithmic number of iterations.
    """
    edges = materialize_table(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        leaders = materialize_table(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = materialize_table(
            _normalize_edges(
                relabel_nodes(
                    relabel_nodes(edges, "source", leaders), "target", leaders
                )
            )
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        labels = relabel_nodes(leaders, "component", labels)
    return materialize_table(labels) if contractions else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return undirected.filter("source <> target").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader. In the first iteration leaves pick their neighbour, so any star collapses at once."""

    def rank_expr(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS rank, {column} AS name)"

    bidirectional_edges = "array(struct(source AS node, target AS other), struct(target AS node, source AS other))"
    min_hash_node = f"least(min({rank_expr('other')}), {rank_expr('node')}).name"
    leader = (
        f"if(count(*) = 1, min(other), {min_hash_node})" if seed == 0 else min_hash_node
    )
    return (
        edges.selectExpr(f"inline({bidirectional_edges})")
        .groupBy("node")
        .agg(expr(leader).alias("component"))
    )


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    relabelled = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")
