"""Connected components by iterative graph contraction.

In each iteration, every node selects its neighbour with the smallest hash and merges into either that neighbour
or the node that neighbour selected. Edges within the resulting groups are dropped. A star contracts in one step, and
reseeding the hash each time shrinks any graph by a constant factor, so a chain of n nodes takes about log n
iterations. This follows Boegeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup
from tallyline.sources.scratch import materialize


def edges_by_shared_value(
    rows: DataFrame, node: str, value: Sequence[str]
) -> DataFrame:
    """Build edges ``a``, ``b`` that connect all nodes with the same non-null ``value``.

    Each node is connected to the minimum node with that value, so n nodes produce n - 1 edges instead of n * n.
    """
    node_bounds = rows.groupBy(*value).agg(
        F.min(node).alias("a"), F.max(node).alias("last")
    )
    shared_values = materialize(node_bounds.filter("a < last").drop("last"))
    return (
        lookup(rows, shared_values, value, sparse=True)
        .select("a", F.col(node).alias("b"))
        .filter("a <> b")
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and component ``size`` for each of the distinct ``nodes``.

    ``links`` is an edge list with columns ``a`` and ``b``, both of which must reference ``nodes``.
    """
    roots = _find_roots(links)
    components = materialize(
        roots.groupBy("root").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    labelled_df = nodes.toDF("node").join(
        lookup(roots, components, ["root"]), "node", "left"
    )
    return labelled_df.selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1) AS size"
    )


def components_from_edges(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` with an edge to its ``component``'s minimum node."""
    roots = _find_roots(links)
    components = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return materialize(lookup(roots, components, ["root"]).select("node", "component"))


def _find_roots(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` with an edge to a ``root`` shared by its whole component."""
    links = _distinct_edges(links)
    mappings = [_moves(links, seed=0)]
    while not (links := _contract_edges(links, mappings[-1])).isEmpty():
        mappings.append(_moves(links, seed=len(mappings)))

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(
            _compose_mappings(mapping, roots).selectExpr(
                "node", "coalesce(root, via) AS root"
            )
        )
    return roots


def _distinct_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _moves(links: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` with an edge to the ``root`` that represents it in the next iteration."""

    def hash_node(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    symmetric_edges = links.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    parents = materialize(
        symmetric_edges.groupBy("node").agg(
            F.min_by("neighbour", hash_node("neighbour")).alias("root")
        )
    )
    min_hash_node = F.when(
        hash_node("via") < hash_node("root"), F.col("via")
    ).otherwise(F.col("root"))
    return materialize(
        _compose_mappings(parents, parents).select("node", min_hash_node.alias("root"))
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Left-join two mappings: ``first`` maps ``node`` to ``via``, and ``second`` maps ``via`` to ``root``."""
    return lookup(
        first.toDF("node", "via"), second.toDF("via", "root"), ["via"], "left"
    )


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = links
    for endpoint in "ab":
        mapped_edges = lookup(
            mapped_edges,
            mapping.toDF(endpoint, f"root_{endpoint}"),
            [endpoint],
            sample_from=links,
        )
    return _distinct_edges(mapped_edges.selectExpr("root_a AS a", "root_b AS b"))
