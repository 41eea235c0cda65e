"""Traverse parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import salted_join
from acquaint.sources.workspace import stage_as_parquet


def find_roots(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node with its ``root`` and its ``depth`` below that root. Nodes must be unique.

    A root is a node whose parent is null or not in ``nodes_df``. Both columns are null for a node
    that is in a cycle or leads into one.

    Uses pointer jumping: each iteration advances a node to its next ancestor's pointer, so a chain
    of n nodes takes about log2(n) iterations. The shallowest unresolved node of a tree always
    resolves in the next iteration, so an iteration that resolves none means only cycles remain.
    Resolved nodes are not rewritten in later iterations.
    """
    active_df = nodes_df.select(
        col(node_col).alias("node"),
        col(node_col).alias("top"),
        lit(0).cast("bigint").alias("depth"),
        col(parent_col).alias("next"),
    )
    resolved_dfs, unresolved_count = [], None
    while True:
        all_nodes_df = union_by_name([*resolved_dfs, active_df])
        resolved_dfs.append(active_df.filter("next IS NULL"))
        active_df = stage_as_parquet(
            _jump_pointers(
                active_df.filter("next IS NOT NULL"), unresolved_count, all_nodes_df
            )
        )
        previous_count = unresolved_count
        unresolved_count = active_df.filter("next IS NOT NULL").count()
        if unresolved_count in (0, previous_count):
            break
    all_nodes_df = union_by_name([*resolved_dfs, active_df])
    has_root = col("next").isNull()
    return all_nodes_df.select(
        col("node").alias(node_col),
        when(has_root, col("top")).alias("root"),
        when(has_root, col("depth")).alias("depth"),
    )


def with_ancestors(
    seed_df: DataFrame, nodes_df: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Return the distinct nodes in ``seed_df`` together with all of their ancestors.

    Each iteration adds the nodes that visited nodes point to, then doubles the distance each
    pointer spans. Edges into a seed node cannot reach anything new, so they are pruned up front.
    """
    visited_df = stage_as_parquet(
        seed_df.select(col(node_col).alias("node")).dropna().distinct()
    )
    edges_df = nodes_df.select(
        col(node_col).alias("node"), col(parent_col).alias("next")
    ).dropna()
    pointers_df = stage_as_parquet(
        edges_df.join(visited_df.toDF("next"), "next", "left_anti")
    )
    max_pointer_count = pointers_df.count()
    while True:
        reached_df = pointers_df.join(visited_df, "node", "left_semi").select(
            col("next").alias("node")
        )
        new_nodes_df = stage_as_parquet(
            reached_df.distinct().join(visited_df, "node", "left_anti")
        )
        if new_nodes_df.isEmpty():
            return visited_df.toDF(node_col)
        visited_df = union_by_name([visited_df, new_nodes_df])
        next_hop_df = pointers_df.select(
            col("node").alias("next"), col("next").alias("beyond")
        )
        two_hop_df = salted_join(
            pointers_df, next_hop_df, ["next"], row_count=max_pointer_count
        )
        pointers_df = stage_as_parquet(
            two_hop_df.select("node", col("beyond").alias("next"))
        )


def _jump_pointers(
    unresolved_df: DataFrame, row_count: int | None, all_nodes_df: DataFrame
) -> DataFrame:
    """Advance the unresolved nodes by one pointer-jumping iteration.

    ``top`` is a node's highest known ancestor, and ``next`` is that ancestor's parent. The join is
    salted because pointers converge on a few ancestors, which increasingly skews the join key.
    """
    ancestors_df = all_nodes_df.select(
        col("node").alias("next"), struct("top", "depth", "next").alias("above")
    )
    return salted_join(
        unresolved_df, ancestors_df, ["next"], "left", row_count=row_count
    ).select(
        "node",
        coalesce("above.top", "top").alias("top"),
        (col("depth") + zeroifnull(col("above.depth") + 1)).alias("depth"),
        "above.next",
    )
