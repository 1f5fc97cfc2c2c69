"""Test vector tile encoding by decoding the output with the protobuf library."""

import struct
from collections import Counter, defaultdict

import pytest
from google.protobuf.empty_pb2 import Empty
from google.protobuf.unknown_fields import UnknownFieldSet

from millage.plain_sql import plain_sql
from millage.plans.maps.vector_tiles import MAX_TILE_BYTES, map_vector_tiles
from tests.support import rows, run_sql


def fields(message):
    values_by_field = defaultdict(list)
    for field in UnknownFieldSet(Empty.FromString(message)):
        values_by_field[field.field_number].append(field.data)
    return values_by_field


def decode_packed_varints(data):
    value = shift = 0
    for byte in data:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            yield value
            value = shift = 0


def decode_attribute(message):
    ((field_number, (value,)),) = fields(message).items()
    return {
        1: bytes.decode,
        3: lambda bits: struct.unpack("<d", struct.pack("<Q", bits))[0],
        5: int,
    }[field_number](value)


def decode(tile):
    (layer,) = map(fields, fields(tile)[3])
    assert (layer[15], layer[1], layer[5]) == ([2], [b"properties"], [4096])
    for feature in map(fields, layer[2]):
        tags, (command, x, y) = list(
            decode_packed_varints(feature[2][0])
        ), decode_packed_varints(feature[4][0])
        assert (feature[3], command) == ([1], 9)
        attributes = {
            layer[3][key].decode(): decode_attribute(layer[4][value])
            for key, value in zip(tags[::2], tags[1::2])
        }
        yield {"x": x // 2, "y": y // 2, **attributes}


@pytest.mark.parametrize("max_bytes", [MAX_TILE_BYTES, 900])
def test_tiles_respect_size_limit_and_account_for_every_point(
    spark, awkward_dir, max_bytes
):
    all_zooms_sql = plain_sql("bill_tiles").replace("range(13, 20)", "range(13, 23)")
    sql = f"""SELECT zoom, tile_x, tile_y, property_key, EffectiveTaxRate, colour,
            floor(4096 * (2 ** zoom * (Longitude + 180) / 360 - tile_x)),
            floor(4096 * (2 ** zoom * (1 - asinh(tan(radians(Latitude))) / pi()) / 2 - tile_y))
        FROM ({all_zooms_sql})"""
    expected_points = {row[:4]: row[4:] for row in rows(run_sql(awkward_dir, sql))}
    tiles = map_vector_tiles(spark, awkward_dir, max_bytes=max_bytes).collect()

    assert {tile[:3]: tile.properties for tile in tiles} == Counter(
        key[:3] for key in expected_points
    )
    assert any(tile.features < tile.properties for tile in tiles) == (
        max_bytes < MAX_TILE_BYTES
    )
    for tile in tiles:
        features = list(decode(bytes(tile.tile)))
        assert len(tile.tile) == tile.size_bytes <= max_bytes
        assert (len(features), sum(feature["point_count"] for feature in features)) == (
            tile.features,
            tile.properties,
        )
        for feature in features:
            actual = (
                feature.get("EffectiveTaxRate"),
                feature["colour"],
                feature["x"],
                feature["y"],
            )
            assert actual == expected_points[(*tile[:3], feature["property_key"])]
