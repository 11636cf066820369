"""Hilbert curve indexing. Points with nearby indexes are geographically close."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# 30 bits per axis give a resolution of a few centimetres. A lookup table encodes three bits per step.
_BITS = 30
_BITS_PER_STEP = 3

# State transition table for one bit per axis. The index is 4 * orientation + 2 * column bit + row bit;
# the value is 4 * quadrant number + next orientation.
_QUADRANTS = (1, 4, 15, 8, 0, 14, 5, 9, 10, 13, 6, 3, 11, 7, 12, 2)


def with_curve_position(points_df: DataFrame, output_col: str) -> DataFrame:
    """Add the Hilbert index of each row's `latitude` and `longitude`. The two lowest bits hold the orientation."""
    cells_per_axis = 2**_BITS_PER_STEP
    max_cell = 2**_BITS - 1
    step_table_sql = f"from_json('{_step_table()}', 'array<int>')"
    df = points_df.selectExpr(
        "*",
        f"floor((longitude + 180) / 360 * {max_cell}) AS _column",
        f"floor((latitude + 180) / 360 * {max_cell}) AS _row",
        f"0L AS {output_col}",
    )
    for shift in reversed(range(0, _BITS, _BITS_PER_STEP)):
        x_sql, y_sql = (
            f"(shiftright({axis}, {shift}) & {cells_per_axis - 1})"
            for axis in ("_column", "_row")
        )
        step_sql = f"get({step_table_sql}, int((({output_col} & 3) * {cells_per_axis} + {x_sql}) * {cells_per_axis} + {y_sql}))"
        # Keep the index non-nullable, or joins would push a null check with every step inlined down to the scan.
        df = df.withColumn(
            output_col,
            expr(
                f"coalesce(shiftleft({output_col} & ~3L, {2 * _BITS_PER_STEP}) + {step_sql}, 0)"
            ),
        )
    return df.drop("_column", "_row")


@cache
def _step_table() -> list[int]:
    """Expand _QUADRANTS into a transition table for _BITS_PER_STEP bits per axis."""

    def encode_cell(code: int, x: int, y: int) -> int:
        for bit in reversed(range(_BITS_PER_STEP)):
            code = (code >> 2) * 16 + _QUADRANTS[
                (code & 3) * 4 + (x >> bit & 1) * 2 + (y >> bit & 1)
            ]
        return code

    cells = range(2**_BITS_PER_STEP)
    return [
        encode_cell(orientation, x, y)
        for orientation in range(4)
        for x in cells
        for y in cells
    ]
