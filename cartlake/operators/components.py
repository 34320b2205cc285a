"""Connected components by iterative graph contraction."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, xxhash64

from cartlake.operators.joins import join_on_id
from cartlake.sources.scratch import materialize, materialize_with_metrics

MAX_EDGES_IN_MEMORY = 2_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` with its `component` (the lowest reachable node id) and that component's `size`.

    `edges_df` has the integer columns `a` and `b`. In each iteration, tasks merge the nodes connected by the
    edges in their partition, and only edges between the merged groups carry over to the next iteration. Nodes
    are ordered by hash, so a path shrinks by a constant fraction per iteration regardless of its id order, and
    the number of iterations is logarithmic. No task needs all edges of a node or of a component.
    """

    def hash_node_id(col_name: str) -> Column:
        # On a single 64-bit integer this hash is a permutation, so node ids cannot collide.
        return xxhash64(col(col_name).cast("bigint"))

    active_edges_df = edges_df.filter(col("a") != col("b")).select(
        greatest(hash_node_id("a"), hash_node_id("b")).alias("high"),
        least(hash_node_id("a"), hash_node_id("b")).alias("low"),
    )
    parents_by_iteration = []
    while True:
        rebalanced_df = active_edges_df.hint("rebalance", "high")
        local_roots_df = materialize(
            rebalanced_df.mapInArrow(
                _make_merge_task(edges_in_memory), "vertex BIGINT, root BIGINT"
            )
        )
        parents_df = local_roots_df.groupBy("vertex").agg(F.min("root").alias("parent"))
        parents_by_iteration.append(parents_df)
        contracted_edges_df = join_on_id(
            local_roots_df, parents_df, "vertex"
        ).selectExpr("root AS high", "parent AS low")
        active_edges_df, metrics = materialize_with_metrics(
            contracted_edges_df.filter("high != low").distinct(), links=count("high")
        )
        if not metrics["links"]:
            break

    roots_df = parents_by_iteration.pop()
    for parents_df in reversed(parents_by_iteration):
        joined_df = join_on_id(
            parents_df, roots_df.toDF("parent", "root"), "parent", "left"
        )
        roots_df = materialize(
            joined_df.select("vertex", coalesce("root", "parent").alias("parent"))
        )

    node_roots_df = nodes_df.withColumn("vertex", hash_node_id("node")).join(
        roots_df, "vertex", "left"
    )
    node_roots_df = node_roots_df.select(
        "node", coalesce("parent", "vertex").alias("root")
    )
    components_df = node_roots_df.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_on_id(node_roots_df, components_df, "root").drop("root")


def _make_merge_task(edges_in_memory: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function. Closures are pickled by value, so executors need not import this package."""

    def find_local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Map each vertex in these batches to the lowest vertex reachable through their edges."""
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        vertices, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(vertices))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"vertex": vertices, "root": vertices[parents]})

    def merge_in_chunks(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_in_memory:
                yield find_local_roots(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield find_local_roots(buffer)

    return merge_in_chunks
