"""Spatial binning of pickups on a square grid, for finer resolution than zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from meterline.functions.geometry import is_valid_position
from meterline.functions.trips import charged_amount
from meterline.operators.graph import connected_components
from meterline.workspace import snapshot

ZOOM_LEVELS = (32, 128, 512)


def _assign_pickup_cells(feed: DataFrame, cells_per_degree: int) -> DataFrame:
    return feed.filter(is_valid_position("startlon", "startlat")).selectExpr(
        "*",
        f"int(floor(startlon * {cells_per_degree:d})) AS cell_x",
        f"int(floor(startlat * {cells_per_degree:d})) AS cell_y",
    )


def count_pickups_by_cell(
    feed: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute the pickup count and average total per cell at each zoom level (cells per degree).

    Rows are aggregated once at the finest level, then rolled up to the coarser levels, which must
    divide it evenly.
    """
    finest = max(levels)
    if any(finest % level for level in levels):
        raise ValueError(f"Every level must divide the finest, {finest}")
    stack_args = ", ".join(
        f"{level}, int(floor(cell_x / {finest // level})), int(floor(cell_y / {finest // level}))"
        for level in levels
    )
    total_amount = charged_amount("totalamount")
    return (
        _assign_pickup_cells(feed, finest)
        .groupBy("cell_x", "cell_y")
        .agg(
            expr("count(*) AS pickups"),
            count(total_amount).alias("paid"),
            F.sum(total_amount).alias("takings"),
        )
        .selectExpr(
            "* EXCEPT (cell_x, cell_y)",
            f"stack({len(levels)}, {stack_args}) AS (cells_per_degree, cell_x, cell_y)",
        )
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            expr("sum(pickups) AS pickups"),
            expr("try_divide(sum(takings), sum(paid)) AS avg_total"),
        )
    )


def find_hotspot_areas(
    feed: DataFrame, cells_per_degree: int = 512, density_factor: int = 2
) -> DataFrame:
    """Cluster dense cells into areas and return each cell with its area's first cell and totals.

    A cell is dense if its count is at least ``density_factor`` times the mean of non-empty cells.
    An area is a connected component of dense cells that share a side or corner (8-connectivity).
    """
    cell_counts = (
        _assign_pickup_cells(feed, cells_per_degree)
        .groupBy("cell_x", "cell_y")
        .agg(expr("count(*) AS pickups"))
    )
    threshold = cell_counts.selectExpr(
        f"try_divide({density_factor:d} * sum(pickups), count(*))"
    ).scalar()

    # Cell IDs are ordered by x, then y. Each contiguous north-south run takes the ID of its first
    # cell, so the connected components search only needs the edges between runs.
    height = 2 * (90 * cells_per_degree + 1)
    dense_cells = snapshot(
        cell_counts.filter(col("pickups") >= threshold)
        .selectExpr("*", f"bigint(cell_x) * {height} + cell_y + {height // 2} AS cell")
        .selectExpr(
            "*",
            "cell - row_number() OVER (PARTITION BY cell_x ORDER BY cell) AS offset",
        )
        .selectExpr(
            "* EXCEPT (offset)", "min(cell) OVER (PARTITION BY cell_x, offset) AS run"
        )
    ).frame
    east_neighbours = (
        f"explode(sequence(cell + {height - 1}, cell + {height + 1})) AS cell"
    )
    edges = dense_cells.selectExpr("run AS src", east_neighbours).join(
        dense_cells.selectExpr("run AS dst", "cell"), "cell"
    )
    labelled_cells = dense_cells.join(
        connected_components(edges), expr("run = node"), "left"
    ).selectExpr("cell_x", "cell_y", "pickups", "coalesce(component, run) AS area")
    areas = labelled_cells.groupBy("area").agg(
        expr(f"int((area - pmod(area, {height})) DIV {height}) AS area_x"),
        expr(f"int(pmod(area, {height}) - {height // 2}) AS area_y"),
        expr("count(*) AS area_cells"),
        expr("sum(pickups) AS area_pickups"),
    )
    return labelled_cells.join(areas, "area").drop("area")
