"""Distances and grid indexing for locations: structs of `latitud` and `longitud` in degrees.

Cells are cubes in a 3D Cartesian grid. Unlike latitude/longitude cells, they keep their size near
the poles and have no discontinuity at the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Packing a cell's three indexes into a 64-bit integer limits the minimum cell size to about 12 m.
_INDEX_BITS = 21
GRID_LEVELS = _INDEX_BITS
FINEST_CELL_KM = (2 * EARTH_RADIUS_KM + 1) / 2 ** (GRID_LEVELS - 1)


def distance_km(a: Column, b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is precise at short range."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(a[axis] - b[axis]) / 2), 2)

    cos_product = F.cos(F.radians(a["latitud"])) * F.cos(F.radians(b["latitud"]))
    half_chord = F.sqrt(
        F.abs(haversine("latitud") + cos_product * haversine("longitud"))
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def to_cartesian(location: Column) -> Column:
    """Convert a location to `x`, `y` and `z` in km from a corner of the Earth's bounding cube."""
    latitude = F.radians(location["latitud"])
    longitude = F.radians(location["longitud"])
    unit_vector = {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
    return F.struct(
        *(
            ((value + 1) * EARTH_RADIUS_KM).alias(axis)
            for axis, value in unit_vector.items()
        )
    )


def _encode_cell_id(x: Column, y: Column, z: Column) -> Column:
    return F.shiftleft(x, 2 * _INDEX_BITS) + F.shiftleft(y, _INDEX_BITS) + z


def get_cell_id(point: Column, cell_size_km: Column) -> Column:
    """Return the id of the grid cell containing a Cartesian point."""
    return _encode_cell_id(*(F.floor(point[axis] / cell_size_km) for axis in "xyz"))


def get_covering_cells(
    point: Column, radius_km: Column, cell_size_km: Column
) -> Column:
    """Return the one to eight cells covering a radius, which must be at most half the cell size."""

    def get_index_bounds(axis: str) -> list[Column]:
        low = F.greatest(point[axis] - radius_km, F.lit(0.0))
        high = F.least(point[axis] + radius_km, F.lit(2 * EARTH_RADIUS_KM))
        return [F.floor(low / cell_size_km), F.floor(high / cell_size_km)]

    xs, ys, zs = (get_index_bounds(axis) for axis in "xyz")
    return F.array_distinct(
        F.array(*(_encode_cell_id(x, y, z) for x in xs for y in ys for z in zs))
    )
