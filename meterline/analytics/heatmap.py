"""Origin-destination matrix of the busiest routes, by zone name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_set, explode, expr, lit

from meterline.analytics.routes import top_routes
from meterline.workspace import snapshot


@dataclass(frozen=True)
class RouteMatrix:
    """A sparse origin-destination matrix and its sorted destination names."""

    cells: DataFrame
    destinations: list[str]

    @classmethod
    def of(
        cls,
        route_counts: DataFrame,
        zone_lookup: DataFrame,
        limit: int = 100,
        min_trips: int = 1000,
    ) -> RouteMatrix:
        """Build a matrix of the top ``limit`` routes, with at most ``limit`` destination columns.

        Routes with a null zone name are dropped. Routes with the same pair of zone names are
        averaged, not summed. Cells below ``min_trips`` become null but keep their row and column.
        """
        cells = snapshot(
            top_routes(route_counts, zone_lookup, limit)
            .dropna(subset=["pickup_location", "dropoff_location"])
            .groupBy("pickup_location", "dropoff_location")
            .agg(
                expr("count(*) AS route_count"),
                expr(
                    f"IF(avg(trip_count) < {min_trips:d}, NULL, avg(trip_count)) AS trip_count"
                ),
            ),
            destinations=array_sort(collect_set("dropoff_location")),
        )
        return cls(cells.frame, cells.metrics["destinations"])

    def long(self) -> DataFrame:
        """Return one row per origin-destination pair, including pairs with no route."""
        destination_names = lit(self.destinations).cast("array<string>")
        origins = self.cells.select("pickup_location").distinct()
        return (
            origins.withColumn("dropoff_location", explode(destination_names))
            .join(self.cells, ["pickup_location", "dropoff_location"], "left")
            .fillna({"route_count": 0})
        )

    def wide(self) -> DataFrame:
        """Pivot to one row per origin and one column per destination, both sorted by name."""
        return (
            self.cells.groupBy("pickup_location")
            .pivot("dropoff_location", self.destinations)
            .max("trip_count")
            .toDF(*_disambiguate_labels(["pickup_location", *self.destinations]))
            .orderBy("pickup_location")
        )


def _disambiguate_labels(names: list[str]) -> list[str]:
    """Add a numeric suffix to names that would collide as case-insensitive Spark column names."""
    labels: dict[str, str] = {}
    for name in names:
        label, suffix = name, 1
        while label.lower() in labels:
            suffix += 1
            label = f"{name} ({suffix})"
        labels[label.lower()] = label
    return list(labels.values())
