"""2D and 3D spatial grids, and a distance join against sparsely distributed locations."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chargelake.functions.sphere import (
    AXES,
    km_to_chord_length,
    great_circle_km_sql,
    squared_chord_sql,
    unit_vector_sql,
)
from chargelake.operators.hot_keys import look_up

_CELL_COORDINATE_COLUMNS = {"cell_y": "latitude", "cell_x": "longitude"}

# Safety factor that enlarges or shrinks cubes so that rounding errors cannot affect the result.
_MARGIN = 1.001


def grid_cell(cell_size_deg: float | str) -> list[Column]:
    """Return `cell_y` and `cell_x` for a row's latitude and longitude. The cell size is a number or a column name."""
    return [
        expr(f"int(floor({coord_col} / {cell_size_deg})) AS {cell_col}")
        for cell_col, coord_col in _CELL_COORDINATE_COLUMNS.items()
    ]


def with_cell_centre(cells_df: DataFrame, cell_size_deg: float) -> DataFrame:
    """Add the `latitude` and `longitude` of the centre of each grid cell (`cell_y`, `cell_x`)."""
    return cells_df.selectExpr(
        "*",
        *(
            f"({cell_col} + 0.5D) * {cell_size_deg} AS {coord_col}"
            for cell_col, coord_col in _CELL_COORDINATE_COLUMNS.items()
        ),
    )


def with_cube_id(
    points_df: DataFrame, max_distance_km: float, output_col: str
) -> DataFrame:
    """Add each point's 3D grid cube id. Any two points in the same cube are within `max_distance_km`."""
    cube_id_sql = _cube_sql("_", km_to_chord_length(max_distance_km) / 3**0.5 / _MARGIN)
    return points_df.selectExpr("*", *unit_vector_sql("_")).selectExpr(
        *points_df.columns, f"{cube_id_sql} AS {output_col}"
    )


def join_within_distance(
    points_df: DataFrame, sparse_df: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every `sparse_df` row within `radius_km`, adding the struct `near` and `distance_km`.

    Space is partitioned into cubes twice as wide as the radius, and each sparse row is replicated to
    the eight cubes its radius can overlap. `sparse_df` must have low spatial density, as cell centres
    do. This bounds the number of candidates per point, however dense the points are.
    """
    cube_size = 2 * km_to_chord_length(radius_km) * _MARGIN
    offsets_sql = ", ".join(
        f"{_cube_id_sql(*corner, cube_size)}" for corner in product("01", repeat=3)
    )
    vectors_df = sparse_df.selectExpr("struct(*) AS near", *unit_vector_sql("_near_"))
    replicated_df = vectors_df.selectExpr(
        "*", f"explode(array({offsets_sql})) AS _step"
    )
    replicated_df = replicated_df.selectExpr(
        *vectors_df.columns,
        f"{_cube_sql('_near_', cube_size, shift=-0.5)} + _step AS _cube",
    )

    probe_df = points_df.selectExpr("*", *unit_vector_sql("_own_")).selectExpr(
        "*", f"{_cube_sql('_own_', cube_size)} AS _cube"
    )
    squared_distance_sql = squared_chord_sql("_own_", "_near_")
    pairs_df = look_up(probe_df, replicated_df, ["_cube"], "inner").filter(
        f"{squared_distance_sql} <= {km_to_chord_length(radius_km) ** 2!r}D"
    )
    return pairs_df.selectExpr(
        *points_df.columns,
        "near",
        f"{great_circle_km_sql(squared_distance_sql)} AS distance_km",
    )


def _cube_sql(prefix: str, cube_size: float, shift: float = 0.0) -> str:
    return _cube_id_sql(
        *(f"floor({prefix}{axis} / {cube_size!r}D + {shift}D)" for axis in AXES),
        cube_size,
    )


def _cube_id_sql(x: str, y: str, z: str, cube_size: float) -> str:
    cubes_per_axis = int(2 / cube_size) + 8
    return f"(({x} * {cubes_per_axis}L + {y}) * {cubes_per_axis}L + {z})"
