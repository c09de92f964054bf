"""Minimal Mapbox Vector Tile decoder, used to verify encoded tiles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice


def decode_tile(tile: bytes) -> list[dict]:
    """Decode each feature into a dict of its properties, `layer` name and `rings` of (x, y) points."""
    features = []
    for layer in map(_decode_message, _decode_message(tile)[3]):
        assert layer[15] == [2] and layer[5] == [4096]
        keys = [key.decode() for key in layer[3]]
        values = [
            v[1][0].decode() if v[1] else v[4][0]
            for v in map(_decode_message, layer[4])
        ]
        for feature in map(_decode_message, layer[2]):
            tags = list(_decode_varints(iter(feature[2][0])))
            properties = {
                keys[key]: values[value] for key, value in zip(tags[::2], tags[1::2])
            }
            features.append(
                {
                    **properties,
                    "layer": layer[1][0].decode(),
                    "rings": _rings(feature[4][0]),
                }
            )
    return features


def _rings(geometry: bytes) -> list[list[tuple[int, int]]]:
    varints = _decode_varints(iter(geometry))
    rings = []
    x = 0
    y = 0
    for command in varints:
        if command & 7 == 1:
            rings.append([])
        for _ in range(0 if command & 7 == 7 else command >> 3):
            dx, dy = (-(n + 1) // 2 if n % 2 else n // 2 for n in islice(varints, 2))
            x, y = x + dx, y + dy
            rings[-1].append((x, y))
    return rings


def _decode_message(data: bytes) -> dict[int, list]:
    stream, fields = iter(data), defaultdict(list)
    varints = _decode_varints(stream)
    for tag in varints:
        value = next(varints)
        fields[tag >> 3].append(bytes(islice(stream, value)) if tag & 7 == 2 else value)
    return fields


def _decode_varints(stream: Iterator[int]) -> Iterator[int]:
    value = shift = 0
    for byte in stream:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            yield value
            value = shift = 0
