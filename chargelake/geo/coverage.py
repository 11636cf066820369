"""Network coverage analysis: density maps, routing and new charger placement."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, posexplode

from chargelake.geo.spots import COORDINATE_COLUMNS, group_by_coordinates
from chargelake.network import (
    CONNECTOR_COUNT,
    TOTAL_KW,
    TOTAL_KW_TYPE,
    Network,
    filter_valid_coordinates,
)
from chargelake.operators.graphs import shortest_paths
from chargelake.operators.grid import grid_cell, join_within_distance, with_cell_centre
from chargelake.operators.parallel import repartition_by_workload
from chargelake.operators.proximity import PointIndex
from chargelake.operators.staging import stage_with_metrics, stage

# Grid cell width in degrees at zoom levels 0, 1 and 2.
ZOOM_DEGREES = (4.0, 1.0, 0.25)

_AREA_DEGREES = 0.5
_CANDIDATE_DEGREES = 0.25
_PLACEMENT_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "cell_y": pa.int32(),
        "cell_x": pa.int32(),
        "newly_served": pa.int64(),
        "still_unserved": pa.int64(),
    }
)


def build_density_layers(network: Network) -> DataFrame:
    """Aggregate sites, connectors and installed power per cell and zoom level, rolling up from the finest grid."""
    sites_df = filter_valid_coordinates(
        network.sites_with_totals(
            COORDINATE_COLUMNS, {"connectors": CONNECTOR_COUNT, "total_kw": TOTAL_KW}
        )
    )
    min_cell_degrees = min(ZOOM_DEGREES)
    cells_df = sites_df.groupBy(*grid_cell(min_cell_degrees)).agg(
        count("*").alias("sites"),
        F.sum("connectors").alias("connectors"),
        F.sum("total_kw").alias("total_kw"),
    )
    layers_df = with_cell_centre(cells_df, min_cell_degrees).select(
        "*", posexplode(lit([*ZOOM_DEGREES])).alias("zoom", "width")
    )
    return layers_df.groupBy("zoom", *grid_cell("width")).agg(
        F.sum("sites").alias("sites"),
        expr("coalesce(sum(connectors), 0) AS connectors"),
        expr(f"CAST(coalesce(sum(total_kw), 0) AS {TOTAL_KW_TYPE}) AS total_kw"),
    )


def compute_dc_routes(network: Network, range_km: float = 400.0) -> DataFrame:
    """Compute the minimum hop count and distance to each half-degree cell with DC sites from the densest one."""
    dc_sites_df = network.located_sites_with_dc().filter("has_dc")
    areas = dc_sites_df.groupBy(*grid_cell(_AREA_DEGREES)).agg(
        count("*").alias("dc_sites")
    )
    areas = stage_with_metrics(
        areas.selectExpr(
            "*", f"cell_y * {int(360 / _AREA_DEGREES) + 1}L + cell_x AS vertex"
        )
    )
    origin_df = areas.rows.orderBy(desc("dc_sites"), "cell_y", "cell_x").limit(1)
    centres_df = with_cell_centre(areas.rows, _AREA_DEGREES).select(
        "vertex", *COORDINATE_COLUMNS
    )
    edges_df = join_within_distance(
        repartition_by_workload(centres_df, "vertex", work=areas.count),
        centres_df,
        range_km,
    ).selectExpr(
        "vertex", "near.vertex AS neighbour", "1 AS hops", "distance_km AS route_km"
    )
    return areas.rows.join(
        shortest_paths(origin_df, edges_df, ["hops", "route_km"]), "vertex", "left"
    ).drop("vertex")


def place_new_chargers(
    network: Network, max_placements: int = 10, radius_km: float = 25.0
) -> DataFrame:
    """Greedily select the cell centres that cover the most sites with no DC charging within `radius_km`."""
    sites_df = stage(network.located_sites_with_dc())
    non_dc_df = group_by_coordinates(sites_df.filter("NOT has_dc"))
    served_df = PointIndex.build(
        group_by_coordinates(sites_df.filter("has_dc")).drop("sites")
    ).nearest(non_dc_df, 1, radius_km)
    unserved = stage_with_metrics(
        non_dc_df.join(served_df, "id", "left_anti"), sites=F.sum("sites")
    )
    candidate_sets_df = stage(_count_sites_by_candidate_set(unserved.rows, radius_km))

    placements = []
    unserved_count = unserved.metrics["sites"]
    while unserved_count and len(placements) < max_placements:
        gains_df = (
            candidate_sets_df.selectExpr("inline(cells)", "sites")
            .groupBy("cell_y", "cell_x")
            .agg(F.sum("sites").alias("gain"))
        )
        best_cell = gains_df.orderBy(desc("gain"), "cell_y", "cell_x").first()
        if best_cell is None:
            break
        unserved_count -= best_cell.gain
        placements.append(
            dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (len(placements) + 1, *best_cell, unserved_count),
                )
            )
        )
        candidate_sets_df = candidate_sets_df.filter(
            f"NOT array_contains(cells, struct({best_cell.cell_y} AS cell_y, {best_cell.cell_x} AS cell_x))"
        )
    return sites_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, _PLACEMENT_SCHEMA)
    )


def _count_sites_by_candidate_set(points_df: DataFrame, radius_km: float) -> DataFrame:
    """Sum `sites` grouped by the set of candidate `cells` that would cover them.

    The number of sets depends on geography rather than site count, so each greedy iteration is a small job.
    """
    candidates_df = with_cell_centre(
        points_df.select(*grid_cell(_CANDIDATE_DEGREES)).distinct(), _CANDIDATE_DEGREES
    )
    candidates_by_point = join_within_distance(
        points_df, candidates_df, radius_km
    ).groupBy(points_df.columns)
    candidates_by_point = candidates_by_point.agg(
        expr("sort_array(collect_list(struct(near.cell_y, near.cell_x))) AS cells")
    )
    return candidates_by_point.groupBy("cells").agg(F.sum("sites").alias("sites"))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sites, connectors and installed power into map layers on 4, 1 and 0.25 degree grids."""
    return build_density_layers(Network.read(spark, data_dir))


def dc_corridor_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths from the densest DC area to the other DC areas, with a 400 km range per hop.

    The minimum hop count and distance may come from different routes. Both are null for unreachable areas.
    """
    return compute_dc_routes(Network.read(spark, data_dir))


def new_site_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten new DC charger locations that cover the most sites with no DC charger within 25 km.

    Candidates are the centres of quarter-degree cells. Each placement counts only sites not already covered.
    """
    return place_new_chargers(Network.read(spark, data_dir))
