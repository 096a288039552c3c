"""Local (single-task) and distributed connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import lookup_join
from marquee.runtime import materialize

# Emitted by each comparison tile instead of its matching pairs: for each linked node, the number
# of rows it links to within the tile and the smallest node in its local component.
LINK_SUMMARY_SCHEMA = "node bigint, n_links bigint, root bigint"


def summarize_links(
    nodes: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize edges as ``LINK_SUMMARY_SCHEMA`` rows. ``left`` and ``right`` index into ``nodes``.

    Each node is weighted by its entry in ``copy_counts`` and may appear more than once.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    n_links = np.zeros(len(unique_nodes), np.int64)
    np.add.at(n_links, inverse[left], copy_counts[right])
    np.add.at(n_links, inverse[right], copy_counts[left])
    roots = _find_component_roots(len(unique_nodes), inverse[left], inverse[right])
    is_linked = n_links > 0
    return pa.record_batch(
        {
            "node": unique_nodes[is_linked],
            "n_links": n_links[is_linked],
            "root": unique_nodes[roots[is_linked]],
        }
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each linked non-root node; ``root`` is its component's minimum.

    ``links_df`` is a two-column edge list. Large-star and small-star steps alternate until the
    graph is a star forest (Kiveris et al., 2014), which takes few iterations even for long chains.
    Each step is a min aggregation and a lookup join, so the neighbors of a high-degree node are
    never collected in one task.
    """
    edges_df = materialize(
        links_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as root")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) as (node, is_leaf)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees_df.where("is_leaf = 1 and n > 1").count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    parents_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, parents_df, "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) as root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def assign_components(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Return duplicated or linked nodes with ``n_links`` and their component's ``root``, ``first``.

    ``nodes_df`` is a materialized table with one row per group of exact duplicates: ``node``, the
    number of ``copies`` and the ``first`` of their ids. ``summaries_df`` has ``LINK_SUMMARY_SCHEMA``
    rows that cover each edge exactly once. Exact duplicates count as linked to each other.
    """
    summaries_df = materialize(summaries_df)
    roots_df = connected_components(summaries_df.select("node", "root"))
    totals_df = (
        summaries_df.selectExpr("node", "n_links", "node as root")
        .unionByName(roots_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    members_df = materialize(
        nodes_df.join(totals_df, "node", "left")
        .withColumn("n_links", F.expr("coalesce(n_links, 0) + copies - 1"))
        .withColumn("root", F.coalesce("root", "node"))
        .where("n_links > 0")
    )
    min_ids_df = members_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(members_df.drop("first"), min_ids_df, "root")
