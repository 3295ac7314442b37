"""Spatial joins between points and polygon outlines, implemented as equi-joins on grid cells.

Longitude and latitude are treated as planar coordinates. The grid only prunes candidates; results
always come from exact geometric tests against the polygon edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline.functions.text import quoted
from meterline.workspace import Snapshot, as_lookup, snapshot

_OUTSIDE, _INSIDE, _ON_BORDER = 0, 1, 2
_CELLS_PER_EDGE = 0.5
_DISTANCE_TIE = 1e-12
_SUBDIVISION_LEVELS = 2

# Orient every edge northwards so that adjacent polygons get identical floating-point results on
# a shared boundary and no point falls between them.
_RING_EDGES_SQL = """transform(sequence(1, size(ring) - 1), i -> IF(ring[i - 1][1] <= ring[i][1],
    struct(ring[i - 1][0] AS x1, ring[i - 1][1] AS y1, ring[i][0] AS x2, ring[i][1] AS y2),
    struct(ring[i][0] AS x1, ring[i][1] AS y1, ring[i - 1][0] AS x2, ring[i - 1][1] AS y2)))"""


def _cell_index_sql(coordinate: str, cell_size: float) -> str:
    return f"floor(({coordinate}) / {cell_size}D)"


def _explode_cell_range(low: str, high: str, cell_size: float) -> Column:
    return expr(
        f"explode(sequence({_cell_index_sql(low, cell_size)}, {_cell_index_sql(high, cell_size)}))"
    )


def _is_in_cell(x: str, y: str, cell_size: float) -> Column:
    return expr(
        f"_cell_x = {_cell_index_sql(x, cell_size)} AND _cell_y = {_cell_index_sql(y, cell_size)}"
    )


def _point_in_ring_sql(edges: str, x: str, y: str) -> str:
    """Build SQL that locates a point inside, outside or on a ring by eastward ray casting."""
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    return f"""aggregate({edges}, {_OUTSIDE}, (side, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR side = {_ON_BORDER} THEN side
        WHEN {cross_product} > 0 THEN IF({y} < e.y2, {_INSIDE} - side, side)
        WHEN {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) AND {cross_product} = 0
            THEN {_ON_BORDER}
        ELSE side END)"""


def _with_distance(edges: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``_distance`` from a point to the segment with origin ``_x, _y``, vector ``_dx, _dy``."""
    projection = (
        f"try_divide(({x} - _x) * _dx + ({y} - _y) * _dy, _dx * _dx + _dy * _dy)"
    )
    offsets = f"{x} - _x - _along * _dx AS _east", f"{y} - _y - _along * _dy AS _north"
    return (
        edges.selectExpr("*", f"least(greatest({projection}, 0), 1) AS _along")
        .selectExpr("*", *offsets)
        .selectExpr("*", "sqrt(_east * _east + _north * _north) AS _distance")
        .drop("_along", "_east", "_north")
    )


def _split_cells(edges: DataFrame, cell_size: float, margin: float) -> DataFrame:
    """Split each cell into four of ``cell_size``, pruning edges that cannot be nearest in each.

    Every point in a cell is within ``radius`` of the centre, so its distance to an edge differs
    from the centre's by at most ``radius``.
    """
    for axis in ("_cell_x", "_cell_y"):
        edges = edges.withColumn(
            axis, expr(f"explode(array(2 * {axis}, 2 * {axis} + 1))")
        )
    radius = cell_size / math.sqrt(2) + _DISTANCE_TIE
    min_distance = "min(_distance) OVER (PARTITION BY _parent, _cell_x, _cell_y)"
    return (
        _with_distance(
            edges,
            f"(_cell_x + 0.5D) * {cell_size}D",
            f"(_cell_y + 0.5D) * {cell_size}D",
        )
        .selectExpr(
            "*", f"least({min_distance} + {radius}D, {margin}D) + {radius}D AS _reach"
        )
        .filter("_distance <= _reach")
        .drop("_distance", "_reach")
    )


@dataclass(frozen=True)
class OutlineIndex:
    """A reusable grid index of polygon edges for spatial joins with points."""

    edges: Snapshot
    cell_size: float

    @classmethod
    def build(cls, outlines: DataFrame, row_key: str, label: str) -> OutlineIndex:
        """Index the ``outline`` column. ``row_key`` must be unique; joins return ``label``."""
        edges = snapshot(
            outlines.dropna(subset=[label])
            .selectExpr(
                f"{quoted(row_key)} AS shape",
                f"{quoted(label)} AS label",
                "posexplode_outer(outline.polygons) AS (polygon_no, polygon)",
            )
            .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_no, ring)")
            .selectExpr("*", "transform(ring, point -> point[0]) AS lons")
            .selectExpr(
                "* EXCEPT (lons)", "array_max(lons) - array_min(lons) AS ring_width"
            )
            .selectExpr("* EXCEPT (ring)", f"inline({_RING_EDGES_SQL})"),
            box_area=expr("coalesce(sum((y2 - y1) * ring_width) / 2, 0)"),
            edge_length=expr("coalesce(avg(y2 - y1 + abs(x2 - x1)), 0)"),
        )
        # Keep the cell count proportional to the edge count, regardless of the map's scale.
        cell_area = edges.metrics["box_area"] / max(edges.rows * _CELLS_PER_EDGE, 1)
        return cls(
            edges, max(math.sqrt(cell_area), edges.metrics["edge_length"]) or 1.0
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Candidate polygons per grid cell, with the edges needed for ray casting from it."""
        cell_size = self.cell_size
        edge_filter = (
            f"e -> {_cell_index_sql('greatest(e.x1, e.x2)', cell_size)} >= _cell_x"
        )
        cells = snapshot(
            self.edges.frame.withColumn(
                "_cell_y", _explode_cell_range("y1", "y2", cell_size)
            )
            .repartition("_cell_y")
            .groupBy("_cell_y", "label", "shape", "polygon_no", "ring_no")
            .agg(
                expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
                expr("min(least(x1, x2)) AS west"),
                expr("max(greatest(x1, x2)) AS east"),
            )
            .groupBy("_cell_y", "label", "shape", "polygon_no")
            .agg(
                expr(
                    "flatten(collect_list(edges) FILTER (WHERE ring_no = 0)) AS shell"
                ),
                expr("collect_list(edges) FILTER (WHERE ring_no > 0) AS holes"),
                expr("sum(size(edges)) AS edge_count"),
                expr("min(west) AS west"),
                expr("max(east) AS east"),
            )
            .withColumn("_cell_x", _explode_cell_range("west", "east", cell_size))
            .withColumn("shell", expr(f"filter(shell, {edge_filter})"))
            .groupBy("_cell_y", "_cell_x")
            .agg(
                expr(
                    "collect_list(struct(label, west, east, shell, holes)) AS _polygons"
                ),
                expr("sum(edge_count) AS edge_count"),
            ),
            edge_count=expr("coalesce(sum(edge_count), 0)"),
        )
        return as_lookup(
            cells.frame.drop("edge_count"), rows=cells.metrics["edge_count"]
        )

    def with_covering(
        self, points: DataFrame, lon_col: str, lat_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the minimum label among the outlines that cover each point.

        Boundary points count as covered; points inside holes do not. Returns exactly one row per
        point, and does not shuffle the points if the index is small enough to broadcast.
        """
        x, y = quoted(lon_col), quoted(lat_col)
        covers_sql = f"""{x} >= polygon.west AND {x} <= polygon.east
            AND {_point_in_ring_sql("polygon.shell", x, y)} <> {_OUTSIDE}
            AND forall(polygon.holes, hole -> {_point_in_ring_sql("hole", x, y)} <> {_INSIDE})"""
        label_sql = f"array_min(transform(_polygons, polygon -> IF({covers_sql}, polygon.label, NULL)))"
        return (
            points.join(self._candidates, _is_in_cell(x, y, self.cell_size), "left")
            .withColumn(output_col, expr(label_sql))
            .drop("_cell_x", "_cell_y", "_polygons")
        )

    def with_nearest(
        self, points: DataFrame, lon_col: str, lat_col: str, within: float
    ) -> DataFrame:
        """Add the nearest boundary's ``label`` and ``distance``, or nulls beyond ``within``.

        The rows of ``points`` must be distinct. Ties are broken by the minimum label.
        """
        x, y = quoted(lon_col), quoted(lat_col)
        cell_size = max(self.cell_size, within) / 2**_SUBDIVISION_LEVELS
        candidate_edges = self._edges_by_cell(
            cell_size, margin=within + 2 * _DISTANCE_TIE
        )
        is_nearest = f"_least <= {within}D AND distance <= _least + {_DISTANCE_TIE}D"
        columns = [quoted(column) for column in points.columns]
        return (
            _with_distance(
                points.join(candidate_edges, _is_in_cell(x, y, cell_size), "left"), x, y
            )
            .groupBy(*columns, "label")
            .agg(expr("min(_distance) AS distance"))
            .withColumn("_least", expr(f"min(distance) OVER (PARTITION BY {x}, {y})"))
            .groupBy(*columns)
            .agg(
                expr(f"min(label) FILTER (WHERE {is_nearest}) AS label"),
                expr(f"min(distance) FILTER (WHERE {is_nearest}) AS distance"),
            )
        )

    def _edges_by_cell(self, cell_size: float, margin: float) -> DataFrame:
        """Assign each edge to the cells where it may be the nearest edge within ``margin``.

        Edges are assigned to coarse cells first, which are then subdivided down to ``cell_size``.
        """
        coarse_size = cell_size * 2**_SUBDIVISION_LEVELS
        west = f"least(x1, x2) - {margin}D"
        east = f"greatest(x1, x2) + {margin}D"
        south = f"y1 - {margin}D"
        north = f"y2 + {margin}D"
        segment_exprs = ("x1 AS _x", "y1 AS _y", "x2 - x1 AS _dx", "y2 - y1 AS _dy")
        num_partitions = self.edges.frame.sparkSession.sparkContext.defaultParallelism
        edges = (
            self.edges.frame.withColumn(
                "_cell_x", _explode_cell_range(west, east, coarse_size)
            )
            .withColumn("_cell_y", _explode_cell_range(south, north, coarse_size))
            .selectExpr("_cell_x", "_cell_y", "label", *segment_exprs)
            .withColumn("_parent", F.hash("_cell_x", "_cell_y"))
            .repartition(num_partitions, "_parent")
        )
        for level in range(1, _SUBDIVISION_LEVELS + 1):
            edges = _split_cells(edges, coarse_size / 2**level, margin)
        return snapshot(edges.drop("_parent")).as_lookup()
