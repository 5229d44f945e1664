"""Exact DBSCAN in any number of dimensions, without materialising all neighbour pairs.

Points are bucketed into grid cells small enough that any two points in a cell are neighbours (Gan and Tao,
SIGMOD 2015). A cell with at least ``min_points`` points is dense: all its points are core points of one cluster.
A k-d partition with halo regions finds nearby pairs of non-empty cells. Two steps remain:

- Find the core points in sparse cells. These cells hold few points, so they can be replicated to nearby
  cells, and the number that any point is compared with does not grow with the data.
- Find which dense cells are connected. Extreme points and bounding boxes resolve almost every pair.
  Unresolved pairs that could merge two clusters are subdivided until they are resolved.

Clusters are the connected components of the resulting cell graph. In high dimensions few cells are dense,
and the cost approaches the number of neighbour pairs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    floor,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from marketsift.operators.cleaning import with_pushdown_barrier
from marketsift.operators.components import connected_components
from marketsift.operators.merging import lookup_join
from marketsift.operators.ordering import number_rows
from marketsift.operators.proximity import (
    LEAF_BOXES,
    are_boxes_near,
    is_within_radius,
    find_near_box_pairs,
)
from marketsift.workspace import StagedDataFrame, stage, stage_as_table

# Cell diagonal as a fraction of the radius, with a margin for floating-point error.
_CELL_DIAGONAL_RATIO = 0.999

# Maximum number of axes along which a box's extreme points are tracked.
_MAX_WITNESS_AXES = 4

# Approximate number of sub-boxes per unresolved box. Boxes with few points use a much finer grid to separate them.
_PARTS = 16
_FEW_POINTS, _FINE_CUTS = 64, 1 << 20

# Upper bound on the row size per axis, in bytes, of the tables joined to the points.
_AXIS_BYTES = 128


class _Space:
    """Builds expressions for a given dimensionality and radius. The ``point`` column is an array of coordinates."""

    def __init__(self, num_axes: int, radius: float):
        self.axes = range(num_axes)
        self.radius = radius
        self.row_bytes = max(num_axes, 2) * _AXIS_BYTES

    def cell(self) -> Column:
        cell_width = self.radius * _CELL_DIAGONAL_RATIO / math.sqrt(len(self.axes))
        return struct(
            *(
                floor(col("point")[axis] / cell_width).alias(f"axis_{axis}")
                for axis in self.axes
            )
        )

    def are_neighbours(self, a: Column, b: Column) -> Column:
        return is_within_radius((a[axis] - b[axis] for axis in self.axes), self.radius)

    def outline(self) -> Column:
        """Aggregate a box into its ``size``, ``low`` and ``high`` corners and some extreme points (``outermost``)."""
        coords = [col("point")[axis] for axis in self.axes]
        # Scalar aggregates avoid a sort. They break ties identically, so all coordinates come from the same point.
        extreme_points = [
            array(*(agg_func(coord, order_coord) for coord in coords))
            for order_coord in coords[:_MAX_WITNESS_AXES]
            for agg_func in (min_by, max_by)
        ]
        corners = array(*map(F.min, coords)).alias("low"), array(
            *map(F.max, coords)
        ).alias("high")
        return struct(
            count("*").alias("size"),
            *corners,
            array(*extreme_points).alias("outermost"),
        ).alias("outline")

    def near_pairs(self, pairs_df: DataFrame) -> DataFrame:
        """Keep box pairs with bounds within the radius. ``touch`` flags pairs with neighbouring extreme points."""
        a, b = col("a_outline"), col("b_outline")

        def has_neighbour_in_b(point: Column) -> Column:
            return exists(
                b["outermost"], lambda other: self.are_neighbours(point, other)
            )

        nearby_df = pairs_df.filter(are_boxes_near(a, b, len(self.axes), self.radius))
        return nearby_df.withColumn("touch", exists(a["outermost"], has_neighbour_in_b))

    def part(self) -> Column:
        """Return a point's sub-box ID within its ``outline``. Opposite ends get different IDs, ensuring progress."""
        coarse_bins = max(2, round(_PARTS ** (1 / len(self.axes))))
        num_bins = when(col("outline.size") <= _FEW_POINTS, _FINE_CUTS).otherwise(
            coarse_bins
        )

        def get_bin_index(axis: int) -> Column:
            coord, low, high = (
                col(name)[axis] for name in ("point", "outline.low", "outline.high")
            )
            return least(
                floor(num_bins * try_divide(coord - low, high - low)), num_bins - 1
            ).cast("string")

        return concat_ws(",", *map(get_bin_index, self.axes))


def _find_sparse_neighbours(
    points_df: DataFrame,
    cells: StagedDataFrame,
    cell_pairs: StagedDataFrame,
    space: _Space,
    min_points: int,
) -> DataFrame:
    """Find the neighbours of each point in a sparse cell, identified by the ``loner`` column.

    For each such point, return one row per dense ``cell`` containing a neighbour, and one row per neighbouring
    sparse-cell point (including itself), identified by ``other``.
    """
    sparse_cells_df = cells.rows.filter(~col("dense")).select("cell")
    sparse_points_df = lookup_join(
        points_df, sparse_cells_df, "cell", "semi", cells.size * space.row_bytes
    ).select(
        col("id").alias("loner"),
        col("point").alias("loner_point"),
        col("cell").alias("home"),
    )
    nearby_cells_df = cell_pairs.rows.filter(~col("a_dense")).select(
        col("a_cell").alias("home"),
        col("b_cell").alias("cell"),
        col("b_dense").alias("dense"),
    )
    neighbours_df = (
        lookup_join(
            points_df,
            sparse_points_df.join(nearby_cells_df, "home"),
            "cell",
            "inner",
            cell_pairs.figures["probes"] * space.row_bytes,
        )
        .filter(space.are_neighbours(col("point"), col("loner_point")))
        .groupBy(
            "loner",
            "home",
            "cell",
            when(col("dense"), None).otherwise(col("id")).alias("other"),
        )
        .count()
    )
    is_core = F.sum("count").over(Window.partitionBy("loner")) >= min_points
    return stage(
        neighbours_df.select("loner", "home", "cell", "other", is_core.alias("is_core"))
    ).rows


def _subdivide(
    members_df: DataFrame, unresolved: StagedDataFrame, space: _Space
) -> tuple[DataFrame, DataFrame]:
    """Split the boxes of unresolved pairs. Return their points reassigned to sub-boxes, and the sub-box pairs."""
    stacked_boxes = stack(lit(2), "a", "a_outline", "b", "b_outline").alias(
        "box", "outline"
    )
    boxes_df = (
        unresolved.rows.select(stacked_boxes)
        .withColumn("outline", col("outline").dropFields("outermost"))
        .distinct()
    )
    sub_box = struct(
        "box.cell", concat_ws("/", "box.path", space.part()).alias("path")
    ).alias("box")
    box_points_df = lookup_join(
        members_df, boxes_df, "box", "inner", 2 * unresolved.size * space.row_bytes
    )
    members_df = stage_as_table(
        box_points_df.select(col("box").alias("parent"), sub_box, "point").distinct()
    ).rows
    sub_boxes_df = stage_as_table(
        members_df.groupBy("parent", "box").agg(space.outline())
    ).rows
    pairs_df = unresolved.rows.select(
        col("a").alias("a_parent"), col("b").alias("b_parent")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            sub_boxes_df.toDF(f"{side}_parent", side, f"{side}_outline"),
            f"{side}_parent",
        )
    return members_df.drop("parent"), pairs_df


def _cell_components(
    points_df: DataFrame,
    dense_cells_df: DataFrame,
    cell_pairs_df: DataFrame,
    edges_df: DataFrame,
    space: _Space,
) -> DataFrame:
    """Find the connected components of the cell graph, adding edges between dense cells with neighbouring points."""
    root_box = struct("cell", lit("").alias("path"))
    members_df = points_df.select(root_box.alias("box"), "point")
    pairs_df = cell_pairs_df.filter(
        col("a_dense") & col("b_dense") & (col("a_cell") <= col("b_cell"))
    )
    for side in "ab":
        outlines_df = dense_cells_df.select("cell", root_box, "outline").toDF(
            f"{side}_cell", side, f"{side}_outline"
        )
        pairs_df = pairs_df.join(outlines_df, f"{side}_cell")
    while True:
        checked_df = stage_as_table(
            space.near_pairs(pairs_df.select("a", "a_outline", "b", "b_outline"))
        ).rows
        components_df = connected_components(
            edges_df.union(checked_df.filter(col("touch")).select("a.cell", "b.cell"))
        )
        candidates_df = checked_df.filter(~col("touch")).select(
            "*", col("a.cell").alias("a_cell"), col("b.cell").alias("b_cell")
        )
        for side in "ab":
            candidates_df = lookup_join(
                candidates_df,
                components_df.toDF(f"{side}_cell", f"{side}_component"),
                f"{side}_cell",
                "inner",
            )
        cross_component_df = candidates_df.filter(
            col("a_component") != col("b_component")
        )
        unresolved = stage_as_table(
            cross_component_df.select("a", "a_outline", "b", "b_outline")
        )
        if not unresolved.size:
            return components_df.toDF("cell", "component")
        members_df, pairs_df = _subdivide(members_df, unresolved, space)
        edges_df = components_df.toDF("a", "b")


def density_clusters(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    radius: float = 0.5,
    min_points: int = 5,
    leaf_cells: int = LEAF_BOXES,
) -> DataFrame:
    """Run DBSCAN and return ``cluster_id`` and ``point_kind`` (core, border or noise) for each unique ``key``.

    A core point has at least ``min_points`` points, including itself, within ``radius`` over ``columns``. Clusters
    are numbered from 0 in order of their minimum core point key. Border points get the lowest cluster ID among
    their core neighbours, and noise points get -1. Coordinates must be finite.
    """
    if not columns or radius <= 0:
        raise ValueError("clustering needs at least one column and a positive radius")
    space = _Space(len(columns), radius)
    point = array(*columns).cast("array<double>")
    points_df = with_pushdown_barrier(
        rows.select(key, point).toDF("id", "point"), "cell", space.cell()
    )
    cell_stats_df = points_df.groupBy("cell").agg(
        F.min("id").alias("first_id"), space.outline()
    )
    cells = stage(cell_stats_df.withColumn("dense", col("outline.size") >= min_points))
    dense_cells_df = cells.rows.filter(col("dense"))

    bounds = cells._replace(
        rows=cells.rows.select(
            "cell", "dense", "outline.size", "outline.low", "outline.high"
        )
    )
    pair_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in "ab"
        for name in ("cell", "dense", "size")
    ]
    cell_pairs = stage(
        find_near_box_pairs(bounds, len(columns), radius, leaf_cells).select(
            *pair_cols
        ),
        probes=coalesce(F.sum(when(~col("a_dense"), col("a_size"))), lit(0)),
    )
    neighbours_df = _find_sparse_neighbours(
        points_df, cells, cell_pairs, space, min_points
    )
    sparse_points_df = neighbours_df.filter(col("other") == col("loner"))
    sparse_cores_df = sparse_points_df.filter(col("is_core"))
    sparse_core_neighbours_df = neighbours_df.join(
        sparse_cores_df.select("other"), "other", "semi"
    )
    core_neighbours_df = neighbours_df.filter(col("other").isNull()).unionByName(
        sparse_core_neighbours_df
    )
    # Edges between sparse-cell points appear in both directions, so keep only one.
    keep_edge = col("is_core") & (coalesce("other", "loner") <= col("loner"))
    sparse_edges_df = core_neighbours_df.filter(keep_edge).select(
        col("home").alias("a"), col("cell").alias("b")
    )
    components_df = _cell_components(
        points_df, dense_cells_df, cell_pairs.rows, sparse_edges_df, space
    )

    core_ids_df = dense_cells_df.select("cell", "first_id").union(
        sparse_cores_df.select("home", "loner")
    )
    min_ids_df = (
        core_ids_df.join(components_df, "cell")
        .groupBy("component")
        .agg(F.min("first_id").alias("first_id"))
    )
    cluster_ids_df = number_rows(stage(min_ids_df), ["first_id"], "cluster_id", start=0)
    clusters_df = lookup_join(
        components_df, cluster_ids_df, "component", "inner"
    ).select("cell", "cluster_id")

    dense_labels_df = lookup_join(
        points_df,
        clusters_df.join(dense_cells_df, "cell", "semi"),
        "cell",
        "inner",
        cells.size * space.row_bytes,
    )
    reachable_df = (
        core_neighbours_df.join(clusters_df, "cell")
        .groupBy("loner")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    sparse_labels_df = sparse_points_df.join(reachable_df, "loner", "left").select(
        "loner",
        coalesce("cluster_id", lit(-1)),
        when(col("is_core"), "core")
        .when(col("cluster_id").isNull(), "noise")
        .otherwise("border"),
    )
    return (
        dense_labels_df.select("id", "cluster_id", lit("core"))
        .union(sparse_labels_df)
        .toDF(key, "cluster_id", "point_kind")
    )


def _assign_min_reachable_cluster(
    pairs_df: DataFrame, members_df: DataFrame, found: DataFrame, space: _Space
) -> DataFrame:
    """Update ``found`` with each ``probe``'s lowest cluster ID among paired boxes with a member within the radius.

    A box is subdivided only if its outline is inconclusive and its cluster ID would be the probe's lowest so far.
    """
    probe = col("probe")
    box_cluster_id = col("box.cluster_id")
    probe_box = struct(probe.alias("low"), probe.alias("high"))
    is_near = are_boxes_near(probe_box, col("outline"), len(space.axes), space.radius)
    has_neighbour = exists(
        "outline.outermost", lambda point: space.are_neighbours(probe, point)
    ).alias("touch")
    bounds = col("outline").dropFields("outermost").alias("outline")
    while True:
        checked_df = stage_as_table(
            pairs_df.filter(is_near).select(probe, "box", bounds, has_neighbour)
        ).rows
        reachable_df = found.union(
            checked_df.filter(col("touch")).select(probe, box_cluster_id)
        )
        found = stage_as_table(
            reachable_df.groupBy(probe).agg(F.min("cluster_id").alias("cluster_id"))
        ).rows
        candidates_df = checked_df.filter(~col("touch")).join(found, "probe", "left")
        unresolved = stage_as_table(
            candidates_df.filter(
                isnull("cluster_id") | (box_cluster_id < col("cluster_id"))
            )
        )
        if not unresolved.size:
            return found
        boxes_df = unresolved.rows.select("box", "outline").distinct()
        box_points_df = lookup_join(
            members_df, boxes_df, "box", "inner", unresolved.size * space.row_bytes
        )
        sub_box = (
            col("box")
            .withField("path", concat_ws("/", "box.path", space.part()))
            .alias("box")
        )
        subdivided_df = stage_as_table(
            box_points_df.select(col("box").alias("parent"), sub_box, "point")
        ).rows
        sub_boxes_df = subdivided_df.groupBy("parent", "box").agg(space.outline())
        members_df = subdivided_df.drop("parent")
        pairs_df = lookup_join(
            unresolved.rows.select(probe, col("box").alias("parent")),
            sub_boxes_df,
            "parent",
            "inner",
        )


def assign_clusters_within_radius(
    rows: DataFrame,
    cores_df: DataFrame,
    key: str,
    columns: Sequence[str],
    radius: float = 0.5,
    leaf_cells: int = LEAF_BOXES,
) -> DataFrame:
    """Return each row's ``key`` and the lowest ``cluster_id`` among core points within ``radius``, or -1 if none.

    This applies the border point rule to new rows. Points are deduplicated before assignment. A point that shares
    a cell with a core point is already within the radius, so it is compared only with cells of lower cluster IDs,
    and a cluster's interior generates no candidate pairs. Coordinates must be finite.
    """
    space = _Space(len(columns), radius)
    point = array(*columns).cast("array<double>").alias("point")
    query_df = stage_as_table(rows.select(col(key).alias("id"), point)).rows
    is_probe = isnull("cluster_id")
    combined_df = query_df.select("point").unionByName(
        cores_df.select(point, "cluster_id"), allowMissingColumns=True
    )
    points_df = stage_as_table(
        combined_df.distinct().withColumn("cell", space.cell())
    ).rows
    cells = stage_as_table(points_df.groupBy("cell", "cluster_id").agg(space.outline()))
    cell_clusters_df = (
        cells.rows.filter(~is_probe)
        .groupBy("cell")
        .agg(F.min("cluster_id").alias("own_cluster"))
    )

    def build_root_box(prefix: str = "") -> Column:
        return struct(
            f"{prefix}cell", f"{prefix}cluster_id", lit("").alias("path")
        ).alias("box")

    bounds = cells._replace(
        rows=cells.rows.select("cell", "cluster_id", "outline.low", "outline.high")
    )
    cell_pairs_df = find_near_box_pairs(
        bounds, len(columns), radius, leaf_cells
    ).filter(isnull("a.cluster_id"))
    candidates_df = cell_pairs_df.select("a.cell", build_root_box("b.")).join(
        cell_clusters_df, "cell", "left"
    )
    lower_clusters_df = candidates_df.filter(
        isnull("own_cluster") | (col("box.cluster_id") < col("own_cluster"))
    )
    boxes_df = lower_clusters_df.join(
        cells.rows.filter(~is_probe).select(build_root_box(), "outline"), "box"
    )

    probes_df = points_df.filter(is_probe).select("cell", col("point").alias("probe"))
    same_cell_df = lookup_join(
        probes_df, cell_clusters_df, "cell", "inner", cells.size * space.row_bytes
    ).select("probe", "own_cluster")
    pairs_df = lookup_join(probes_df, boxes_df, "cell", "inner")
    members_df = points_df.filter(~is_probe).select(build_root_box(), "point")
    assignments_df = _assign_min_reachable_cluster(
        pairs_df, members_df, same_cell_df.toDF("probe", "cluster_id"), space
    ).toDF("point", "cluster_id")
    return (
        lookup_join(query_df, assignments_df, "point")
        .select("id", coalesce("cluster_id", lit(-1)))
        .toDF(key, "cluster_id")
    )
