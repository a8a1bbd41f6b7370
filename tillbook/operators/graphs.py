"""Connected components and PageRank over an edge DataFrame."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.session import materialize

CONVERGENCE_CHECK_INTERVAL = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected edges ``(a, b)``.

    Each component is labelled with one of its nodes. Every iteration contracts each node into the
    lowest-ranked of itself and its neighbours, until no edges remain. The first iteration ranks by node id,
    which resolves cliques and stars centred on their lowest node in one pass. Later iterations rank by a
    reseeded hash, so a constant fraction of the nodes is eliminated each time regardless of path length
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for seed in itertools.count():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(
                    _min_ranked_endpoint(seed).alias("component")
                ),
                "merged-nodes",
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "contracted-edges")
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.selectExpr("node AS component", "component AS later")
        joined = lookup_join(
            mapping, next_mapping, ["component"], spread_by=["node"], how="left"
        )
        final_component = coalesce("later", "component").alias("component")
        components = materialize(joined.select("node", final_component), "components")
    return components


def _min_ranked_endpoint(seed: int) -> Column:
    if seed == 0:
        return F.min(least("a", "b"))
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("end"))
        for endpoint in "ab"
    ]
    return F.min(least(*ranked))["end"]


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints with their component, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in ("ab", "ba"):
        lookup = mapping.withColumnRenamed("node", endpoint)
        edges = lookup_join(
            edges, lookup, [endpoint], spread_by=[other_endpoint]
        ).select(col("component").alias(endpoint), other_endpoint)
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute weighted PageRank, the stationary distribution of a random walk, as ``(node, score)``.

    With probability ``damping`` the walk follows an edge ``(source, target, weight)``. Otherwise, and always
    from a dangling node, it teleports to a random node. Scores are accurate to a relative ``tolerance``.

    Teleportation is uniform in both cases, so scores are proportional to the ``visits`` that solve
    ``visits = 1 + damping * inflow``. The maximum change in one iteration of that equation bounds every
    node's relative error, and iteration stops once it is small enough.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", damping * col("weight") / col("outflow")
    )
    # A self-loop with null probability carries each node's previous visits into the next iteration.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "CAST(NULL AS double) AS chance"
    )
    transitions = materialize(self_loops.union(edge_transitions), "walk-steps")

    ranks = nodes.select("node", lit(1 / (1 - damping)).alias("visits"))
    for _ in range(math.ceil(math.log(tolerance, damping))):
        for _ in range(CONVERGENCE_CHECK_INTERVAL):
            ranks = _pagerank_step(ranks, transitions)
        ranks = materialize(ranks, "walk-visits")
        delta = col("visits") - col("before")
        stats = ranks.agg(
            count("*"), F.sum("visits"), F.sum(delta), F.max(F.abs(delta))
        )
        node_count, total_visits, total_delta, max_delta = stats.first()
        if not node_count or max_delta <= tolerance / 2:
            return ranks.select(
                "node", (col("visits") / lit(total_visits)).alias("score")
            )
        # Dangling nodes leak rank mass slowly. Rescale so that inflow balances the leak, to speed up convergence.
        ranks = ranks.select(
            "node",
            (1 + (col("visits") - 1) * node_count / (node_count - total_delta)).alias(
                "visits"
            ),
        )
    raise ArithmeticError(f"the walk did not settle to within {tolerance}")


def _pagerank_step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = transitions.join(
        ranks.selectExpr("node AS source", "visits"), "source"
    )
    return contributions.groupBy(col("target").alias("node")).agg(
        (1 + F.sum(col("visits") * coalesce("chance", lit(0)))).alias("visits"),
        F.max(when(isnull("chance"), col("visits"))).alias("before"),
    )
