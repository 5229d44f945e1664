"""Distance self-join for bounding boxes in any number of dimensions.

A uniform grid would replicate each box to a number of cells that grows exponentially with dimensionality. This module
uses adaptive k-d tree partitioning instead: each oversized leaf is split at the quartiles of the axis with the largest
spread, until no leaf owns more than a set number of boxes. Each box is also replicated to the halo of every other leaf
that could contain a match, so pairs only need to be compared within each leaf.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from marketsift.operators.merging import lookup_join
from marketsift.workspace import StagedDataFrame, stage_as_table

LEAF_BOXES = 2048

# Pad the halo radius so that floating-point rounding cannot drop a pair.
_RADIUS_PADDING_FACTOR = 1.001

# Upper bound on the size of one leaf's ID and split points in a join's hash table.
_SPLIT_BYTES = 256


def is_within_radius(differences: Iterable[Column], radius: float) -> Column:
    """Check whether the Euclidean norm of ``differences`` is at most ``radius``."""
    return (
        sqrt(reduce(add, (difference * difference for difference in differences)))
        <= radius
    )


def _interval_distance(
    a_low: Column, a_high: Column, b_low: Column, b_high: Column
) -> Column:
    return greatest(a_low - b_high, b_low - a_high, lit(0.0))


def are_boxes_near(a: Column, b: Column, ndim: int, radius: float) -> Column:
    """Check whether two boxes (structs with ``low`` and ``high`` corners) are within ``radius`` of each other."""
    return is_within_radius(
        (
            _interval_distance(a["low"][i], a["high"][i], b["low"][i], b["high"][i])
            for i in range(ndim)
        ),
        radius,
    )


def _compute_splits(assignments: DataFrame, ndim: int, leaf_boxes: int) -> DataFrame:
    """Return each oversized leaf's split ``axis``, split points (``cuts``) and maximum box ``width`` on that axis."""

    def build_candidate_split(axis: int) -> Column:
        coord = col("box.low")[axis]
        quartiles = percentile_approx(coord, [0.25, 0.5, 0.75], 100)
        min_coord = F.min(coord)
        max_coord = F.max(coord)
        # Every split point needs at least one box on each side to guarantee progress.
        split_points = array_distinct(array_remove(quartiles, max_coord))
        return struct(
            (quartiles[2] - quartiles[0]).alias("spread"),
            (max_coord - min_coord).alias("extent"),
            lit(axis).alias("axis"),
            when(size(split_points) > 0, split_points)
            .otherwise(array(_split_midpoint(min_coord, max_coord)))
            .alias("cuts"),
            F.max(col("box.high")[axis] - coord).alias("width"),
        )

    candidates = array(*map(build_candidate_split, range(ndim))).alias("candidates")
    leaves = (
        assignments.filter(col("is_own"))
        .groupBy("leaf")
        .agg(count("*").alias("boxes"), candidates)
    )
    oversized_leaves = leaves.filter(col("boxes") > leaf_boxes).select(
        "leaf", array_max("candidates").alias("best")
    )
    return oversized_leaves.filter(col("best.extent") > 0).select(
        "leaf", "best.axis", "best.cuts", "best.width"
    )


def _split_midpoint(min_coord: Column, max_coord: Column) -> Column:
    midpoint = min_coord / 2 + max_coord / 2
    return when(midpoint < max_coord, midpoint).otherwise(min_coord)


def _assign_child_leaves(
    assignments: DataFrame, splits: StagedDataFrame, radius: float
) -> DataFrame:
    """Assign each box of a split leaf to its owning child, and replicate it to the halos of other children in range."""

    def get_child_index(coord: Column) -> Column:
        return coalesce(
            array_size(F.filter("cuts", lambda split_point: split_point < coord)),
            lit(0),
        )

    low = get("box.low", "axis")
    high = get("box.high", "axis")
    padded_radius = radius * _RADIUS_PADDING_FACTOR
    child_indices = sequence(
        get_child_index(low - padded_radius - col("width")),
        get_child_index(high + padded_radius),
    )
    joined_df = lookup_join(
        assignments, splits.rows, "leaf", "left", splits.size * _SPLIT_BYTES
    )
    replicated_df = joined_df.withColumn("part", explode(child_indices))
    is_owner = col("is_own") & (col("part") == get_child_index(low))
    return replicated_df.select(
        concat("leaf", "part").alias("leaf"), is_owner.alias("is_own"), "box"
    )


def find_near_box_pairs(
    boxes: StagedDataFrame, ndim: int, radius: float, leaf_boxes: int = LEAF_BOXES
) -> DataFrame:
    """Return every ordered pair of rows that satisfies ``are_boxes_near`` as structs ``(a, b)``, including self-pairs.

    Each row must hold its corners in the array columns ``low`` and ``high``. Boxes with the same low corner cannot
    be split across leaves, so deduplicate identical boxes first.
    """
    assignments = boxes.rows.select(
        lit("").alias("leaf"), lit(True).alias("is_own"), struct("*").alias("box")
    )
    assignments = stage_as_table(assignments).rows
    while (
        boxes.size > leaf_boxes
        and (
            splits := stage_as_table(_compute_splits(assignments, ndim, leaf_boxes))
        ).size
    ):
        assignments = stage_as_table(
            _assign_child_leaves(assignments, splits, radius)
        ).rows

    def flatten_corners(df: DataFrame, side: str) -> DataFrame:
        """Flatten the corner coordinates. Most pairs fail the filter, and top-level columns are much faster to read."""
        corners = [
            col("box")[bound][i].alias(f"{side}_{bound}_{i}")
            for bound in ("low", "high")
            for i in range(ndim)
        ]
        return df.select("leaf", col("box").alias(side), *corners)

    # Owned boxes are bounded per leaf, so they form the hash join's build side. Salt the key when there are few leaves.
    num_partitions = max(
        assignments.sparkSession.sparkContext.defaultParallelism,
        boxes.size // (4 * leaf_boxes),
    )
    num_salts = max(1, num_partitions * leaf_boxes // (boxes.size + leaf_boxes))
    build_df = flatten_corners(assignments.filter(col("is_own")), "a").withColumn(
        "lane", explode(lit(list(range(num_salts))))
    )
    probe_df = (
        flatten_corners(assignments, "b")
        .withColumn("lane", pmod(F.hash("b"), num_salts))
        .repartition(num_partitions, "leaf", "lane")
    )
    distances = (
        _interval_distance(
            *(col(f"{side}_{bound}_{i}") for side in "ab" for bound in ("low", "high"))
        )
        for i in range(ndim)
    )
    return (
        probe_df.join(build_df.hint("shuffle_hash"), ["leaf", "lane"])
        .filter(is_within_radius(distances, radius))
        .select("a", "b")
    )
