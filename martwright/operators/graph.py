"""Graph algorithms over bidirectional edge lists (``node``, ``neighbour``).

Neighbours are only aggregated or joined, never collected into a list, so high-degree nodes are safe to process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

ITERATIONS_PER_PLAN = 5


def to_bidirectional_edges(
    pairs: DataFrame, src: str, dst: str, *extra_columns: str
) -> DataFrame:
    """Expand each undirected pair into two directed edges."""
    return pairs.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)", *extra_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in materialized ``edges`` with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node picks as its
    representative the node with the lowest hash among itself and its neighbours, then merges into that node's
    representative. This removes a constant fraction of the nodes, so even a long chain needs only O(log n)
    iterations, each on a smaller graph.
    """
    mappings = []
    while not edges.isEmpty():
        min_priority = least(
            _priority("node", len(mappings)), _priority("neighbour", len(mappings))
        )
        mapping = edges.groupBy("node").agg(
            F.min(min_priority).getField("id").alias("component")
        )
        mappings.append(materialize(_compose_mappings(mapping, mapping)))
        for endpoint in ("node", "neighbour"):
            edges = (
                lookup(edges, mappings[-1].toDF(endpoint, "component"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = materialize(edges.filter("node != neighbour").distinct())

    labels = (
        mappings.pop() if mappings else edges.selectExpr("node", "node AS component")
    )
    for mapping in reversed(mappings):
        labels = _compose_mappings(mapping, labels)
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s total ``weight`` and PageRank ``score`` from materialized, weighted edges; scores sum to 1."""
    weights = edges.groupBy("node").agg(F.sum("weight").alias("node_weight"))
    transitions = materialize(
        lookup(edges, weights, "node").selectExpr(
            "node", "neighbour", "weight / node_weight AS share"
        )
    )
    uniform_score = 1 / max(weights.count(), 1)
    scores = weights.select("node", lit(uniform_score).alias("score"))
    updated_score = expr("sum(score * share)") * damping + (1 - damping) * uniform_score
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = (
            lookup(transitions, scores, "node")
            .groupBy(expr("neighbour AS node"))
            .agg(updated_score.alias("score"))
        )
    return weights.withColumnRenamed("node_weight", "weight").join(scores, "node")


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings, applying ``first`` and then ``second``."""
    next_mapping = second.selectExpr("node AS component", "component AS onward")
    return lookup(first, next_mapping, "component", "left").selectExpr(
        "node", "coalesce(onward, component) AS component"
    )


def _priority(node_column: str, iteration: int) -> Column:
    return expr(
        f"struct(xxhash64({iteration}, {node_column}) AS hash, {node_column} AS id)"
    )
