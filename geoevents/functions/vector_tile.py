"""Column expressions that serialize features to the Mapbox Vector Tile (MVT) format, version 2."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoevents.functions.binding import bind

# Tile coordinates range from 0 to EXTENT, with y increasing southwards.
EXTENT = 4096

# MVT geometry types and command IDs. A command is encoded as its ID + 8 * its repeat count.
POINT, POLYGON = 1, 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7


def point_commands(x: str, y: str) -> Column:
    """Build the geometry commands for a point from SQL expressions for its integer tile coordinates."""
    return F.expr(f"array({MOVE_TO} + 8, {_zigzag_sql(x)}, {_zigzag_sql(y)})")


def polygon_commands(rings: str) -> Column:
    """Build the geometry commands for open rings of integer coordinates, delta-encoded across all rings."""
    prev_point_sql = f"coalesce(get(r, i - 1), try_element_at(get({rings}, n - 1), -1), (0 AS x, 0 AS y))"
    delta_sql = f"array({_zigzag_sql(f'p.x - {prev_point_sql}.x')}, {_zigzag_sql(f'p.y - {prev_point_sql}.y')})"
    command_sql = f"""CASE i WHEN 0 THEN array({MOVE_TO} + 8)
                         WHEN 1 THEN array({LINE_TO} + 8 * (size(r) - 1)) ELSE array() END"""
    ring_sql = f"array_append(flatten(transform(r, (p, i) -> concat({command_sql}, {delta_sql}))), {CLOSE_PATH} + 8)"
    return F.expr(f"flatten(transform({rings}, (r, n) -> {ring_sql}))")


def _zigzag_sql(number: str) -> str:
    """Return SQL that zigzag-encodes an integer, mapping 0, -1, 1, -2, ... to 0, 1, 2, 3, ..."""
    return f"int(abs(4 * int({number}) + 1) div 2)"


def encode_geometry(commands: Column) -> Column:
    """Encode a feature's type and geometry fields."""
    geometry_type = F.when(F.size(commands) == 3, POINT).otherwise(POLYGON)
    return F.concat(
        _encode_varint_field(3, geometry_type),
        _encode_bytes_field(4, _encode_varints(commands)),
    )


def encode_value(value: Column, is_string: bool) -> Column:
    """Encode a string or integer as an entry in a layer's value table. Return null for null input."""
    return _encode_bytes_field(
        4,
        (
            _encode_bytes_field(1, value.cast("binary"))
            if is_string
            else _encode_varint_field(4, value)
        ),
    )


def encode_feature(geometry: Column, tags: Column) -> Column:
    """Encode a feature. `tags` holds pairs of indexes into the layer's key and value tables."""
    return _encode_bytes_field(
        2, F.concat(_encode_bytes_field(2, _encode_varints(tags)), geometry)
    )


def encode_layer(name: Column, keys: Sequence[str], content: Column) -> Column:
    """Encode a layer from its concatenated features and values. Concatenated layers form a tile."""
    header = [
        _encode_varint_field(15, F.lit(2)),
        _encode_bytes_field(1, name.cast("binary")),
        _encode_varint_field(5, F.lit(EXTENT)),
    ]
    return _encode_bytes_field(
        3,
        F.concat(
            *header,
            *[_encode_bytes_field(3, F.lit(key.encode())) for key in keys],
            content,
        ),
    )


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts neither validate nor alter the bytes."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _encode_varint_field(number: int, value: Column) -> Column:
    """Encode a 64-bit integer as a Protocol Buffers varint field."""
    return F.concat(F.lit(bytes([number << 3])), F.unhex(_varint_hex(value)))


def _encode_bytes_field(number: int, value: Column) -> Column:
    tag = F.lit(bytes([number << 3 | 2]))
    return bind(
        value,
        lambda payload: F.concat(tag, F.unhex(_varint_hex(F.length(payload))), payload),
    )


def _encode_varints(numbers: Column) -> Column:
    return F.unhex(F.array_join(F.transform(numbers, _varint_hex), ""))


def _varint_hex(number: Column) -> Column:
    """Encode a varint as hex: 7 bits per byte, low bits first, with the continuation bit on all but the last byte."""
    bits = number.cast("bigint")

    def encode_byte(shift: Column) -> Column:
        shifted = F.call_function("shiftrightunsigned", bits, shift)
        return F.right(
            F.hex(
                shifted.bitwiseAND(0x7F)
                + F.when(shifted.between(0, 0x7F), 0x100).otherwise(0x180)
            ),
            F.lit(2),
        )

    multi_byte_hex = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.length(F.bin(bits)) - 1, F.lit(7)), encode_byte
        ),
        "",
    )
    return F.when(
        bits.between(0, 0x7F), F.right(F.hex(bits + 0x100), F.lit(2))
    ).otherwise(multi_byte_hex)
