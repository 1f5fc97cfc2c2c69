"""Mapbox Vector Tile (MVT 2.1) encoding for tiles with a single point layer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# A tile is 2**12 units wide and high.
EXTENT_BITS = 12

# Protobuf field numbers and geometry codes from the MVT specification.
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_TEXT = 1
_VALUE_DOUBLE = 3
_VALUE_UNSIGNED = 5
_POINT = 1
_MOVE_TO_ONCE = 9


def encode_points(points: ColumnOrName, layer_name: str) -> Column:
    """Encode an array of ``struct<x, y, ...>`` as a tile; the other fields become attributes.

    This is the only function here that uses a Python UDF, since Spark cannot write protobuf without
    an extra package. Attributes may be strings, doubles or non-negative integers; nulls are omitted.
    """

    @F.arrow_udf("binary")
    def encode(tiles: pa.Array) -> pa.Array:
        return _encode_tiles(tiles, layer_name)

    return encode(points)


def _encode_tiles(tiles: pa.ListArray, layer_name: str) -> pa.Array:
    """Encode a batch of tiles, vectorizing each field across all features."""
    points = tiles.flatten()
    tile_indices = tiles.value_parent_indices().to_numpy()
    keys = [field.name for field in points.type if field.name not in ("x", "y")]

    # Each tile stores a deduplicated value table, which its features reference by index.
    encoded = pa.concat_arrays(
        [_encode_values(points.field(key)) for key in keys]
    ).dictionary_encode()
    is_valid = encoded.is_valid().to_numpy(zero_copy_only=False)
    refs = (
        np.tile(tile_indices, len(keys)) << 32 | encoded.indices.fill_null(0).to_numpy()
    )[is_valid]
    unique_refs = np.unique(refs)
    value_indices = np.zeros(len(encoded), np.int64)
    value_indices[is_valid] = np.searchsorted(unique_refs, refs) - np.searchsorted(
        unique_refs, refs >> 32 << 32
    )
    tags = pc.if_else(
        is_valid,
        _concat_bytes(
            _encode_varints(np.repeat(np.arange(len(keys)), len(points))),
            _encode_varints(value_indices),
        ),
        b"",
    )
    tags = _concat_bytes(
        *(tags.slice(key * len(points), len(points)) for key in range(len(keys)))
    )

    geometry = _concat_bytes(
        bytes([_MOVE_TO_ONCE]),
        *(_encode_varints(2 * points.field(axis).to_numpy()) for axis in "xy"),
    )
    geometry_type = _encode_varint_field(_FEATURE_TYPE, [_POINT])[0]
    features = _concat_bytes(
        _encode_length_delimited_field(_FEATURE_TAGS, tags),
        geometry_type,
        _encode_length_delimited_field(_FEATURE_GEOMETRY, geometry),
    )
    layers = _concat_bytes(
        *_encode_varint_field(_LAYER_VERSION, [2]),
        *_encode_length_delimited_field(_LAYER_NAME, pa.array([layer_name])),
        *_encode_varint_field(_LAYER_EXTENT, [2**EXTENT_BITS]),
        _concat_by_tile(
            _encode_length_delimited_field(_LAYER_FEATURE, features),
            tile_indices,
            len(tiles),
        ),
        *_encode_length_delimited_field(_LAYER_KEY, pa.array(keys)),
        _concat_by_tile(
            _encode_length_delimited_field(
                _LAYER_VALUE, encoded.dictionary.take(unique_refs % 2**32)
            ),
            unique_refs >> 32,
            len(tiles),
        ),
    )
    return _encode_length_delimited_field(_TILE_LAYER, layers)


def _concat_by_tile(
    parts: pa.Array, tile_indices: np.ndarray, num_tiles: int
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(tile_indices, np.arange(num_tiles + 1)), parts
        ),
        b"",
    )


def _encode_values(values: pa.Array) -> pa.Array:
    if pa.types.is_floating(values.type):
        raw_bytes = (
            pa.array(values.fill_null(0).to_numpy().astype("<f8"))
            .view(pa.binary(8))
            .cast(pa.binary())
        )
        return pc.if_else(
            values.is_valid(),
            _concat_bytes(bytes([_VALUE_DOUBLE << 3 | 1]), raw_bytes),
            None,
        )
    if pa.types.is_integer(values.type):
        return pc.if_else(
            values.is_valid(),
            _encode_varint_field(_VALUE_UNSIGNED, values.fill_null(0)),
            None,
        )
    return _encode_length_delimited_field(_VALUE_TEXT, values)


def _encode_varint_field(field_number: int, values: ArrayLike) -> pa.Array:
    return _concat_bytes(bytes([field_number << 3]), _encode_varints(values))


def _encode_length_delimited_field(field_number: int, payloads: pa.Array) -> pa.Array:
    lengths = _encode_varints(pc.binary_length(payloads).fill_null(0))
    return _concat_bytes(
        bytes([field_number << 3 | 2]), lengths, payloads.cast(pa.binary())
    )


def _encode_varints(values: ArrayLike) -> pa.Array:
    values = np.asarray(values, np.int64)
    shifts = np.arange(0, int(values.max(initial=1)).bit_length(), 7)
    shifted = values[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    encoded = (shifted & 0x7F | (shifted > 0x7F) << 7).astype(np.uint8)[byte_mask]
    offsets = np.concatenate([[0], np.cumsum(byte_mask.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    )


def _concat_bytes(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
