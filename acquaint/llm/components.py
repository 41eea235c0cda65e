"""Distributed connected components for graphs whose edges don't fit on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from acquaint.llm.batches import Batches, map_batches
from acquaint.operators.frames import fan_out
from acquaint.operators.salting import salted_join
from acquaint.sources.workspace import stage_as_parquet

EDGE_SCHEMA = "node bigint, root bigint"
# Sized to fit in one batch, at 16 bytes per edge.
EDGES_PER_TASK = 200_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` holds undirected edges as two integer columns. Root nodes get no row of their own.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al.,
    2014), so a path of n nodes takes about log2(n) iterations. Between iterations, each task
    contracts its local edges into stars; larger partitions save more iterations. Each iteration is
    staged as Parquet, so losing an executor costs only one iteration.
    """
    while True:
        partitioned_df = edges_df.repartition(1 + edges_df.count() // links_per_task)
        edges_df = stage_as_parquet(
            map_batches(partitioned_df, _contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal equivalent edge set, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _contract_edges(batches: Batches) -> Batches:
    for batch in batches:
        yield compute_star_edges(
            *(column.to_numpy().astype(np.int64) for column in batch.columns)
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        fan_out(["node", "points"], [(edges_df["node"], 1), (edges_df["root"], 0)])
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter("points = 1 AND links > 1").isEmpty()


def _get_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    joined_df = salted_join(
        edges_df,
        _get_min_neighbors(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return stage_as_parquet(
        joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = salted_join(edges_df, _get_min_neighbors(edges_df), ["node"])
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
