"""Connected components by randomised contraction.

Each node merges into the first-ranked node in its neighbourhood, and the process repeats on the
contracted graph. With a fresh pseudo-random ranking, each iteration removes a constant fraction of
the nodes, so even a long chain takes a logarithmic number of progressively cheaper iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). On alternate
iterations a node may not choose itself, which merges all leaves of a hub at once instead of half.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from rollcall.operators.joins import lookup
from rollcall.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node ID in its `component`.

    Nodes that have only self-loops are excluded.
    """
    edges_df = _canonical_edges(pairs_df.toDF("node", "other"))
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = materialize(_select_representatives(edges_df, len(mappings)))
        edges_df = _canonical_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "node", mapping_df), "other", mapping_df
            )
        )
        mappings.append(mapping_df)

    # Compose the mappings in reverse so that each iteration's nodes are processed only once.
    members_df = mappings.pop() if mappings else edges_df.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        members_df = materialize(_relabel_nodes(mapping_df, "leader", members_df))

    component_ids_df = members_df.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return lookup(members_df, component_ids_df, "leader").select("node", "component")


def _canonical_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialize the result."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(
        edges_df.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _select_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    def rank(node: Column) -> Column:
        # Callers build star graphs around a minimum ID. Ranking by ID collapses them on iteration 0.
        return xxhash64(node, lit(iteration)) if iteration else node

    src, dst = col("node"), col("other")
    best_node = when(rank(src) <= rank(dst), src).otherwise(dst)
    candidate_pairs = (
        (src, dst, dst, src) if iteration % 2 else (src, best_node, dst, best_node)
    )
    return (
        edges_df.select(stack(lit(2), *candidate_pairs).alias("node", "candidate"))
        .groupBy("node")
        .agg(min_by("candidate", rank(col("candidate"))).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    joined_df = lookup(df, mapping_df.toDF(node_col, "_leader"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )
