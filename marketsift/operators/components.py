"""Connected components of an undirected graph."""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, nullif, stack, when

from marketsift.operators import forests
from marketsift.operators.merging import lookup_join
from marketsift.workspace import stage_as_table

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(forests)

# Number of edges that a task contracts at a time.
TASK_EDGES = 1_000_000


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbour_df = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return lookup_join(edges, min_neighbour_df, "node", "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    larger_df = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        col("other") >= col("node")
    )
    return stage_as_table(
        larger_df.select(
            col("other").alias("node"), col("least").alias("other")
        ).distinct()
    ).rows


def _small_star(edges: DataFrame) -> DataFrame:
    smaller_df = _with_min_neighbour(edges).select(
        when(col("other") == col("least"), col("node"))
        .otherwise(col("other"))
        .alias("node"),
        col("least").alias("other"),
    )
    return stage_as_table(smaller_df.distinct()).rows


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Compute ``(node, component)`` rows from ``(a, b)`` edges. A component's id is its smallest node.

    Nodes must be non-null values of an orderable type, or flat structs of such values. Represent an isolated
    node as a self-loop. Each task first contracts its local edges, like a map-side combiner. Large-star and
    small-star steps (Kiveris et al., SoCC 2014) then alternate until convergence, when every node with a
    smaller neighbour has no other neighbours.
    """
    staged = stage_as_table(edges.select("a", "b"))
    coalesced_df = staged.rows.coalesce(max(1, math.ceil(staged.size / task_edges)))
    contracted_df = coalesced_df.mapInArrow(
        partial(forests.contract, most_edges=task_edges),
        coalesced_df.toDF("node", "other").schema,
    )
    current_edges = stage_as_table(contracted_df).rows
    while True:
        neighbours = _symmetrise_edges(current_edges).groupBy("node")
        nodes = stage_as_table(
            neighbours.agg(
                least(F.min("other"), "node").alias("component"),
                (
                    (F.min("other") < col("node"))
                    & (F.max(nullif("other", "node")) > F.min("other"))
                ).alias("unsettled"),
            ),
            unsettled=count_if("unsettled"),
        )
        if not nodes.figures["unsettled"]:
            return nodes.rows.drop("unsettled")
        current_edges = _small_star(_large_star(current_edges))
