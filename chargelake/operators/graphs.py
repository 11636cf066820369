"""Connected components and shortest paths using iterative joins, with reliable checkpoints to truncate lineage."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage_with_metrics, stage
from chargelake.settings import TASK_GRAPH_EDGES

_HOPS_PER_CHECKPOINT = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated vertex (`id`) of the edges (`a`, `b`) with the minimum id in its `component`.

    Each task first contracts its local edges to star graphs. While the graph is still large, every
    vertex is merged into the neighbour with the lowest hash. This shrinks any graph, including long
    chains, by a constant factor per iteration (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Once the edge count is small enough, a single task processes the rest.
    """
    max_task_edges = TASK_GRAPH_EDGES.of(edges_df.sparkSession)

    def contract_partitions(df: DataFrame) -> DataFrame:
        return (
            df.select("a", "b")
            .filter("a != b")
            .mapInArrow(
                partial(_contract_to_stars, max_task_edges), "a bigint, b bigint"
            )
        )

    graph = stage_with_metrics(contract_partitions(edges_df).filter("a != b"))
    mappings = []
    while graph.count > max_task_edges:
        candidates_df = graph.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (id, component)"
        )
        hash_order = struct(xxhash64("component", lit(len(mappings))), "component")
        mappings.append(
            stage_with_metrics(
                candidates_df.groupBy("id").agg(
                    min_by("component", hash_order).alias("component")
                )
            )
        )
        relabelled_df = look_up(
            graph.rows.selectExpr("a AS id", "b"), mappings[-1], ["id"]
        )
        relabelled_df = look_up(
            relabelled_df.selectExpr("component AS a", "b AS id"), mappings[-1], ["id"]
        )
        graph = stage_with_metrics(
            contract_partitions(
                relabelled_df.selectExpr("a", "component AS b").distinct()
            ).filter("a != b")
        )

    labels_df = contract_partitions(graph.rows.coalesce(1)).toDF("id", "component")
    if not mappings:
        return labels_df
    for mapping in reversed(mappings):
        joined_df = look_up(
            mapping.rows, labels_df.toDF("component", "merged"), ["component"]
        )
        labels_df = joined_df.select(
            "id", coalesce("merged", "component").alias("component")
        )
    labels_df = stage(labels_df)
    min_ids_df = labels_df.groupBy("component").agg(F.min("id").alias("lowest"))
    return look_up(labels_df, min_ids_df, ["component"]).selectExpr(
        "id", "lowest AS component"
    )


def _contract_to_stars(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each vertex to the minimum vertex of its component, in chunks of about `limit` edges."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > limit:
            yield contract_local_components(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield contract_local_components(pa.Table.from_batches(buffer))


def contract_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Replace a task's edges (`a`, `b`) with one edge from each vertex to the minimum vertex of its component."""
    vertex_ids, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(vertex_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"a": vertex_ids, "b": vertex_ids[parent]})


def shortest_paths(
    sources_df: DataFrame, edges: DataFrame, cost_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum total of each cost for every `vertex` reachable from the source vertices.

    Edges go from an integer `vertex` to a `neighbour` and must have non-negative costs. Each cost is
    minimised independently, so different costs may follow different paths. Uses Bellman-Ford: only
    vertices that improved in one iteration propagate their totals in the next, until convergence.
    """
    edges = stage_with_metrics(
        edges.select(
            expr("2 * vertex + 1 AS slot"),
            struct("neighbour", *cost_cols).alias("edge"),
        )
    )
    edge_schema = edges.rows.schema["edge"].dataType
    zero_costs = (
        lit(0).cast(edge_schema[cost].dataType).alias(cost) for cost in cost_cols
    )
    min_costs_df = sources_df.select("vertex", *zero_costs, lit(True).alias("improved"))
    while True:
        for _ in range(_HOPS_PER_CHECKPOINT):
            min_costs_df = _relax_edges(min_costs_df, edges.for_join(), cost_cols)
        checkpoint = stage_with_metrics(min_costs_df, improving=count_if("improved"))
        min_costs_df = checkpoint.rows
        if not checkpoint.metrics["improving"]:
            return min_costs_df.drop("improved")


def _relax_edges(
    min_costs_df: DataFrame, edges_df: DataFrame, cost_cols: Sequence[str]
) -> DataFrame:
    """Run one Bellman-Ford iteration, relaxing the outgoing edges of vertices that just improved.

    Edges use a vertex's odd `slot` as the join key. Its even slot matches no edge and carries the
    current totals forward. One join therefore produces both kinds of candidate, whereas a union
    would double the query plan on every iteration.
    """
    slots_df = min_costs_df.selectExpr(
        "*", "explode(sequence(2 * vertex, 2 * vertex + int(improved))) AS slot"
    )
    candidates_df = slots_df.join(edges_df, "slot", "left").selectExpr(
        "coalesce(edge.neighbour, vertex) AS vertex",
        "edge IS NULL AS own",
        *(f"{cost} + coalesce(edge.{cost}, 0) AS {cost}" for cost in cost_cols),
    )
    unchanged_sql = " AND ".join(
        f"min({cost}) <=> min({cost}) FILTER (WHERE own)" for cost in cost_cols
    )
    return candidates_df.groupBy("vertex").agg(
        *(F.min(cost).alias(cost) for cost in cost_cols),
        expr(f"NOT ({unchanged_sql}) AS improved"),
    )
