"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The algorithm converges in a logarithmic number of rounds, even for long chains, and never increases
the edge count. Neighbourhoods are never collected: their minimum id is aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.frames import materialize_narrow
from hoopline.operators.joins import prepare_skew_lookup


def connected_components(
    input_edges: DataFrame, estimated_edge_count: float = 0
) -> DataFrame:
    """Label each node with the minimum id in its connected component.

    Each input edge points from ``doc_id`` to a smaller ``component_id``. The result has those two
    columns and one row per node, excluding the minimum node of each component.
    ``estimated_edge_count`` is an approximate upper bound used to size intermediate files.
    """
    edges = materialize_narrow(
        input_edges.select("doc_id", "component_id").distinct(), estimated_edge_count
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize_narrow(step(edges), estimated_edge_count)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, doc_id, component_id, component_id, doc_id) AS (node, other)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("doc_id").agg(F.min("component_id")).toDF("component_id", "least")
    )
    return edges.join(
        prepare_skew_lookup(min_neighbours), "component_id", "left"
    ).select("doc_id", F.coalesce("least", "component_id").alias("component_id"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("doc_id").agg(F.min("component_id").alias("least"))
    source_id = F.when(F.col("component_id") == F.col("least"), F.col("doc_id"))
    return (
        edges.join(prepare_skew_lookup(min_neighbours), "doc_id")
        .select(source_id.otherwise(F.col("component_id")), "least")
        .toDF("doc_id", "component_id")
        .distinct()
    )
