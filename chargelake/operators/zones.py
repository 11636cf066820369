"""Time zone lookup using a spatial join between points and zone polygons.

The point-in-polygon test uses ray casting: a point is inside if an eastward ray crosses an odd number
of edges. Holes are therefore excluded, and a point on a shared boundary belongs to the polygon to its
east or north. Polygons are tiled on a grid. Interior cells map directly to a zone, while boundary
cells store only the edges that a ray from inside the cell can intersect. Each lookup takes one
equi-join and at most a few dozen comparisons, all in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chargelake.operators.hot_keys import look_up
from chargelake.operators.parallel import repartition_by_workload
from chargelake.operators.staging import Measured, stage_with_metrics

# Sentinel time zone for points that are outside every polygon or have invalid coordinates.
NO_ZONE = "None"

_CELLS_PER_DEGREE = 2
# Coordinates beyond this extent, including infinities, are clamped to the outermost cells.
_GRID_EXTENT_DEGREES = 512
_GRID_WIDTH = 2 * _GRID_EXTENT_DEGREES * _CELLS_PER_DEGREE + 1


def _grid_index_sql(degrees: str) -> str:
    """Return SQL for the grid row of a latitude or the grid column of a longitude."""
    return f"floor(greatest(least({degrees}, {_GRID_EXTENT_DEGREES}D), -{_GRID_EXTENT_DEGREES}D) * {_CELLS_PER_DEGREE})"


def _cell(row: str, column: str) -> str:
    return f"({row} * {_GRID_WIDTH} + {column})"


def _point_in_polygon_sql(edges: str, latitude: str, longitude: str) -> str:
    ray_crosses_edge = f"""edge.south <= {latitude} AND {latitude} < edge.north
        AND {longitude} < edge.foot + ({latitude} - edge.south) * edge.slope"""
    return f"size(filter({edges}, edge -> {ray_crosses_edge})) % 2 = 1"


def _zone_lookup_sql(pieces: str, latitude: str, longitude: str) -> str:
    """Return SQL for the zone of the first polygon piece in a cell that contains the point."""
    contains_point = f"piece.edges IS NULL OR {_point_in_polygon_sql('piece.edges', latitude, longitude)}"
    return f"IF({pieces}[0].edges IS NULL, {pieces}[0], get(filter({pieces}, piece -> {contains_point}), 0)).zone"


def _explode_edges(polygons: DataFrame) -> DataFrame:
    """Return one row per edge and grid row it spans. Edges point north so shared boundaries evaluate identically."""
    is_finite = "abs(vertex.lat) < double('inf') AND abs(vertex.lon) < double('inf')"
    rings = polygons.selectExpr(
        "struct(zone_name, polygon_id, utc_offset_minutes) AS zone",
        f"explode(transform(rings, ring -> filter(ring, vertex -> {is_finite}))) AS ring",
    )
    segments = rings.selectExpr("zone", "ring", "posexplode(ring) AS (place, one)")
    segments = segments.selectExpr(
        "zone", "one", "ring[(place + 1) % size(ring)] AS other"
    )
    endpoints = segments.selectExpr(
        "zone",
        "IF(one.lat < other.lat, one, other) AS low",
        "IF(one.lat < other.lat, other, one) AS high",
    )
    return endpoints.selectExpr(
        "zone",
        f"explode(sequence({_grid_index_sql('low.lat')}, {_grid_index_sql('high.lat')})) AS grid_row",
        f"""struct(
            low.lat AS south, high.lat AS north, low.lon AS foot,
            try_divide(high.lon - low.lon, high.lat - low.lat) AS slope,
            {_grid_index_sql("least(low.lon, high.lon)")} AS first_column,
            {_grid_index_sql("greatest(low.lon, high.lon)")} AS last_column) AS edge""",
    )


def _pieces(edges: DataFrame) -> DataFrame:
    """Return one row per polygon and cell it overlaps, with null edges if it covers the whole cell."""
    strips = edges.groupBy("zone", "grid_row").agg(
        expr("collect_list(edge) AS edges"),
        expr("sequence(min(edge.first_column), max(edge.last_column)) AS grid_columns"),
    )
    cells = strips.selectExpr(
        "zone", "grid_row", "edges", "explode(grid_columns) AS grid_column"
    )
    is_boundary_cell = "exists(edges, edge -> edge.first_column <= grid_column AND grid_column <= edge.last_column)"
    cell_centre = (
        f"((grid_{axis} + 0.5D) / {_CELLS_PER_DEGREE})" for axis in ("row", "column")
    )
    candidate_edges = f"IF({is_boundary_cell}, filter(edges, edge -> edge.last_column >= grid_column), NULL)"
    return cells.filter(
        f"{is_boundary_cell} OR {_point_in_polygon_sql('edges', *cell_centre)}"
    ).selectExpr(
        "grid_row", "grid_column", f"struct(zone, {candidate_edges} AS edges) AS piece"
    )


@dataclass(frozen=True)
class ZoneIndex:
    """A grid index mapping each cell to its polygon pieces, sorted by zone name and polygon id."""

    cells: Measured

    @classmethod
    def build(cls, polygons: DataFrame) -> "ZoneIndex":
        """Tile the polygons into grid cells. All steps reuse a single shuffle by grid row."""
        pieces = _pieces(
            repartition_by_workload(
                _explode_edges(polygons), "grid_row", work=_GRID_WIDTH
            )
        )
        cells = pieces.groupBy("grid_row", "grid_column").agg(
            expr("sort_array(collect_list(piece)) AS _pieces")
        )
        return cls(
            stage_with_metrics(
                cells.selectExpr(
                    f"{_cell('grid_row', 'grid_column')} AS _cell", "_pieces"
                )
            )
        )

    def with_zone(
        self, points: DataFrame, latitude: str, longitude: str, output_col: str = "zone"
    ) -> DataFrame:
        """Add the containing polygon's `zone_name`, `polygon_id` and `utc_offset_minutes` as a struct.

        Overlaps are resolved by lowest zone name, then lowest id. The struct is null if no polygon matches.
        """
        return self._with(
            points,
            latitude,
            longitude,
            f"{_zone_lookup_sql('_pieces', latitude, longitude)} AS {output_col}",
        )

    def with_timezone(
        self,
        points: DataFrame,
        latitude: str,
        longitude: str,
        output_col: str = "timezone",
    ) -> DataFrame:
        """Add each point's time zone name, or the string 'None' if no polygon matches."""
        zone = _zone_lookup_sql("_pieces", latitude, longitude)
        return self._with(
            points,
            latitude,
            longitude,
            f"coalesce({zone}.zone_name, '{NO_ZONE}') AS {output_col}",
        )

    def register_function(self, name: str = "get_timezone") -> None:
        """Register the lookup as the SQL function `<name>(latitude, longitude)`. Spark plans each call as a join."""
        spark = self.cells.rows.sparkSession
        self.cells.for_join().createOrReplaceTempView(f"{name}_cells")
        pieces_query = f"SELECT _pieces FROM {name}_cells WHERE _cell = {_cell(_grid_index_sql('lat'), _grid_index_sql('lon'))}"
        pieces_type = self.cells.rows.schema["_pieces"].dataType.simpleString()
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_among(pieces {pieces_type}, lat DOUBLE, lon DOUBLE)
            RETURNS STRING RETURN coalesce({_zone_lookup_sql("pieces", "lat", "lon")}.zone_name, '{NO_ZONE}')"""
        )
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat DOUBLE, lon DOUBLE)
            RETURNS STRING RETURN {name}_among(({pieces_query}), lat, lon)"""
        )

    def _with(
        self, points: DataFrame, latitude: str, longitude: str, output_expr: str
    ) -> DataFrame:
        points_with_cell = points.selectExpr(
            "*",
            f"{_cell(_grid_index_sql(latitude), _grid_index_sql(longitude))} AS _cell",
        )
        return look_up(points_with_cell, self.cells, ["_cell"]).selectExpr(
            "* EXCEPT (_cell, _pieces)", output_expr
        )
