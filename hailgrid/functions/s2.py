"""S2 cell operations as native Spark expressions.

Jobs represent a cell by its *cell number*: the cube face followed by two bits of Hilbert curve
position per level. This is the S2 id without its trailing marker bit and zeros. Unlike the unsigned
id, it fits in a bigint, sorts in id order and yields parent cells by bit shifting. `cell_id`
converts it to the published format.
"""

import json
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    conv,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_replace,
    rpad,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    trim,
    when,
)

from hailgrid.functions.columns import with_columns_no_pushdown

LEVEL = 15
MAX_LEVEL = 30
FACES = 6

# The S2 Hilbert curve: the position of quadrant 2i + j in each of the four orientations, and the
# change of orientation on entering each position.
_QUADRANT_TO_POSITION = ((0, 1, 3, 2), (0, 3, 1, 2), (2, 3, 1, 0), (2, 1, 3, 0))
_POSITION_TO_ORIENTATION = (1, 0, 0, 3)

# Per-face SQL expressions that convert (x, y, z) to (u, v) and back.
_FACE_XYZ_TO_UV = (
    ("_y / _x", "_z / _x"),
    ("-_x / _y", "_z / _y"),
    ("-_x / _z", "-_y / _z"),
    ("_z / _x", "_y / _x"),
    ("_z / _y", "-_x / _y"),
    ("-_y / _z", "-_x / _z"),
)
_FACE_UV_TO_XYZ = (
    ("1", "_u", "_v"),
    ("-_u", "1", "_v"),
    ("-_u", "-_v", "1"),
    ("-1", "-_v", "-_u"),
    ("_v", "-1", "-_u"),
    ("_v", "_u", "-1"),
)


def with_cell(df: DataFrame, level: int = LEVEL) -> DataFrame:
    """Add `cell`, the cell number for `lat` and `lng`; null if either coordinate is null."""
    if not 1 <= level <= MAX_LEVEL:
        raise ValueError(f"level must be from 1 to {MAX_LEVEL}, not {level}")
    xyz_df = _with_sql_columns(
        df,
        _x="cos(radians(lng)) * cos(radians(lat))",
        _y="sin(radians(lng)) * cos(radians(lat))",
        _z="sin(radians(lat))",
    )
    return _with_cell_from_xyz(xyz_df, level, "cell").select(*df.columns, "cell")


def with_centre(df: DataFrame, level: int = LEVEL) -> DataFrame:
    """Add `centre_lat` and `centre_lng`, the centre of `cell` in degrees."""
    return _with_xyz_from_face_ij(_with_face_ij(df, level), level).select(
        *df.columns,
        F.expr("degrees(atan2(_z, sqrt(_x * _x + _y * _y))) AS centre_lat"),
        F.expr("degrees(atan2(_y, _x)) AS centre_lng"),
    )


def with_neighbours(df: DataFrame, level: int = LEVEL) -> DataFrame:
    """Explode each row into four, one per `neighbour` that shares an edge with `cell`."""
    offsets_sql = "inline(array(struct(0, -1), struct(1, 0), struct(0, 1), struct(-1, 0))) AS (_di, _dj)"
    face_ij_df = _with_face_ij(df, level).selectExpr("*", offsets_sql)
    xyz_df = _with_xyz_from_face_ij(
        _with_sql_columns(face_ij_df, _i="_i + _di", _j="_j + _dj"), level
    )
    return _with_cell_from_xyz(xyz_df, level, "neighbour").select(
        *df.columns, "neighbour"
    )


def parent(cell: Column | str, level: int) -> Column:
    """Return the cell number of a level-15 cell's ancestor at `level`. Level 0 is the face."""
    return shiftright(cell, 2 * (LEVEL - level))


def cell_id(cell: Column | str, level: Column | int = LEVEL) -> Column:
    """Return the S2 cell id as an unsigned decimal string."""
    return conv(_hex_id(cell, level), 16, 10)


def token(cell: Column | str, level: Column | int = LEVEL) -> Column:
    """Return the S2 token: the id as 16 lowercase hex digits with trailing zeros stripped."""
    return regexp_replace(lower(lpad(_hex_id(cell, level), 16, "0")), "0+$", "")


def parse_cell_id(text: Column) -> Column:
    """Strictly parse a level-15 S2 cell id into a cell number; return null if invalid."""
    marker_bit = 1 << 2 * (MAX_LEVEL - LEVEL)
    is_in_range = text.rlike(r"^[1-9]\d{0,19}\z") & (
        lpad(text, 20, "0") < str(FACES << 61)
    )
    bits = conv(when(is_in_range, text), 10, -10).cast("bigint")
    has_marker = bits.bitwiseAND(2 * marker_bit - 1) == marker_bit
    return when(has_marker, shiftrightunsigned(bits, marker_bit.bit_length()))


def parse_cell_id_or_token(text: Column) -> Column:
    """Like `parse_cell_id`, but also accept a token or an id padded with spaces or leading zeros."""
    trimmed = trim(text)
    id_from_token = when(
        trimmed.rlike(r"^\p{XDigit}{9}\z"), conv(rpad(trimmed, 16, "0"), 16, 10)
    )
    return parse_cell_id(id_from_token.otherwise(ltrim(trimmed, lit("0"))))


def _hex_id(cell: Column | str, level: Column | int) -> Column:
    cell_with_marker = shiftleft(cell, 1).bitwiseOR(1)
    return F.hex(
        call_function("shiftleft", cell_with_marker, lit(2 * (MAX_LEVEL - level)))
    )


def _with_cell_from_xyz(xyz_df: DataFrame, level: int, output_col: str) -> DataFrame:
    """Convert (_x, _y, _z) to a face and grid coordinates (_i, _j), then to a cell number."""
    num_steps = _steps(level)
    grid_size = 8**num_steps
    face_ij_df = _with_sql_columns(
        xyz_df,
        _face="""CASE WHEN abs(_x) > abs(_y) AND abs(_x) > abs(_z) THEN if(_x < 0, 3, 0)
                      WHEN abs(_y) > abs(_z) THEN if(_y < 0, 4, 1)
                      WHEN _x IS NOT NULL THEN if(_z < 0, 5, 2) END""",
    )
    face_ij_df = _with_sql_columns(
        face_ij_df,
        _u=_case_by_face(_FACE_XYZ_TO_UV, 0),
        _v=_case_by_face(_FACE_XYZ_TO_UV, 1),
    )
    face_ij_df = _with_sql_columns(
        face_ij_df,
        _i=_uv_to_grid_index("_u", grid_size),
        _j=_uv_to_grid_index("_v", grid_size),
    )
    blocks = [
        f"((_i >> {3 * n}) & 7) * 8 + ((_j >> {3 * n}) & 7)"
        for n in reversed(range(num_steps))
    ]
    hilbert_df, positions = _traverse_hilbert_curve(face_ij_df, blocks, inverse=False)
    cell_sql = _concat_bits(["bigint(_face)", *positions], width=6)
    return with_columns_no_pushdown(
        hilbert_df, {output_col: F.expr(f"{cell_sql} >> {2 * (3 * num_steps - level)}")}
    )


def _with_face_ij(df: DataFrame, level: int) -> DataFrame:
    """Decode `cell` into its face and grid coordinates (_i, _j)."""
    num_steps = _steps(level)
    padding = 3 * num_steps - level
    positions = [
        f"int(((cell << {2 * padding}) >> {6 * n}) & 63)"
        for n in reversed(range(num_steps))
    ]
    face_df = _with_sql_columns(df, _face=f"int(cell >> {2 * level})")
    hilbert_df, blocks = _traverse_hilbert_curve(face_df, positions, inverse=True)
    i = _concat_bits([f"({block} >> 3)" for block in blocks], width=3)
    j = _concat_bits([f"({block} & 7)" for block in blocks], width=3)
    return _with_sql_columns(hilbert_df, _i=f"{i} >> {padding}", _j=f"{j} >> {padding}")


def _traverse_hilbert_curve(
    df: DataFrame, inputs: list[str], inverse: bool
) -> tuple[DataFrame, list[str]]:
    """Look up each six-bit input in the Hilbert table, using the previous step's orientation.

    Returns the DataFrame with one column added per step, and the SQL for each step's six-bit output.
    """
    outputs, prev_step = [], "_face % 2"
    for index, bits in enumerate(inputs):
        step_col = f"_step{index}"
        df = _with_sql_columns(
            df,
            **{
                step_col: f"get({_build_hilbert_lookup(inverse)}, ({bits}) * 4 + {prev_step} % 4)"
            },
        )
        outputs.append(f"({step_col} >> 2)")
        prev_step = step_col
    return df, outputs


def _concat_bits(parts: list[str], width: int) -> str:
    return reduce(lambda high, low: f"(({high} << {width}) + {low})", parts)


def _with_xyz_from_face_ij(face_ij_df: DataFrame, level: int) -> DataFrame:
    """Convert a face and grid coordinates (_i, _j) to the cell's centre point (_x, _y, _z)."""
    uv_df = _with_sql_columns(
        face_ij_df,
        _u=_grid_index_to_uv("_i", 2**level),
        _v=_grid_index_to_uv("_j", 2**level),
    )
    x, y, z = (_case_by_face(_FACE_UV_TO_XYZ, axis) for axis in range(3))
    return _with_sql_columns(uv_df, _x=x, _y=y, _z=z)


def _uv_to_grid_index(coordinate: str, grid_size: int) -> str:
    """Build SQL that converts u or v to a face grid index using S2's quadratic projection."""
    half_sqrt = f"0.5D * sqrt(1 + 3 * abs({coordinate}))"
    return f"least(int({grid_size} * if({coordinate} >= 0, {half_sqrt}, 1 - {half_sqrt})), {grid_size - 1})"


def _grid_index_to_uv(index: str, grid_size: int) -> str:
    """Build SQL that converts a grid index to the u or v coordinate of the cell centre.

    An index one step outside the grid maps to a point just past the face's edge, which lies in
    the adjacent cell on the neighbouring face.
    """
    s = f"(({index} + 0.5D) / {grid_size})"
    unclamped_uv = (
        f"if({s} >= 0.5D, 4 * {s} * {s} - 1, 1 - 4 * (1 - {s}) * (1 - {s})) / 3"
    )
    return f"greatest(least({unclamped_uv}, 1 + 1e-12), -1 - 1e-12)"


@cache
def _build_hilbert_lookup(inverse: bool) -> str:
    """Build a lookup table for three levels of the Hilbert curve as a SQL array constant.

    Each index is (8i + j) * 4 + orientation, and each entry is position * 4 + next orientation.
    The inverse table swaps 8i + j and position.
    """
    table = [0] * 256
    for index in range(256):
        block, start_orientation = divmod(index, 4)
        position, orientation = 0, start_orientation
        for bit in (2, 1, 0):
            quadrant = 2 * (block >> (3 + bit) & 1) + (block >> bit & 1)
            child_position = _QUADRANT_TO_POSITION[orientation][quadrant]
            position = 4 * position + child_position
            orientation = orientation ^ _POSITION_TO_ORIENTATION[child_position]
        source, target = (position, block) if inverse else (block, position)
        table[4 * source + start_orientation] = 4 * target + orientation
    return f"from_json('{json.dumps(table, separators=(',', ':'))}', 'array<int>')"


def _steps(level: int) -> int:
    """Return the number of three-level lookups needed to reach `level`."""
    return -(-level // 3)


def _case_by_face(face_exprs: tuple[tuple[str, ...], ...], axis: int) -> str:
    cases = " ".join(
        f"WHEN {face} THEN {face_exprs[face][axis]}" for face in range(FACES)
    )
    return f"CASE _face {cases} END"


def _with_sql_columns(df: DataFrame, **exprs: str) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
