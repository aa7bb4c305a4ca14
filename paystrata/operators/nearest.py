"""Nearest-neighbour search: the closest place to each position within a given radius.

Positions are converted to 3D points and binned into cubic grid cells as wide as the radius. Any
match then lies in the surrounding 3x3x3 cells, including at the poles and across the date line.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    lit,
    radians,
    rint,
    sin,
    struct,
)

from paystrata.functions.geometry import EARTH_RADIUS_KM, great_circle_km
from paystrata.operators.lookup import broadcast_if_small
from paystrata.schemas import POSITION_COLUMNS
from paystrata.workspace import materialize

# Distances are compared to the micrometre, so floating-point error does not break ties.
_TIE_KM = 1e-9
_CELLS_PER_AXIS = 2**20
_MIN_CELL_KM = 4 * EARTH_RADIUS_KM / _CELLS_PER_AXIS
_INITIAL_RADIUS_FRACTION = 1 / 8


def nearest_places(
    positions: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Return the nearest ``place_id`` and its ``distance_km`` for each distinct position.

    Positions with no place within ``radius_km`` are omitted. Ties go to the lowest ``place_id``.
    Places without valid coordinates are ignored. ``positions`` is evaluated twice, so
    materialize it first if it is expensive to compute.
    """
    sites = (
        places.where(
            col("latitud").between(-90, 90) & col("longitud").between(-180, 180)
        )
        .groupBy(col("latitud").alias("site_lat"), col("longitud").alias("site_lon"))
        .agg(F.min("place_id").alias("place_id"))
    )
    # Search a small radius first to limit the number of candidates in dense areas.
    matched = materialize(
        _nearest_within(positions, sites, radius_km * _INITIAL_RADIUS_FRACTION)
    )
    unmatched = positions.join(matched, list(POSITION_COLUMNS), "left_anti")
    return matched.unionByName(_nearest_within(unmatched, sites, radius_km))


def _nearest_within(
    positions: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    lat, lon, site_lat, site_lon = map(col, (*POSITION_COLUMNS, "site_lat", "site_lon"))
    cell_km = max(radius_km, _MIN_CELL_KM)
    offsets = lit([_cell_id(*offset) for offset in product((-1, 0, 1), repeat=3)])
    sites_by_cell = sites.withColumn("_shift", explode(offsets)).select(
        *sites.columns,
        (_grid_cell(site_lat, site_lon, cell_km) + col("_shift")).alias("_cube")
    )
    sort_key = struct(rint(col("distance_km") / _TIE_KM), "place_id", "distance_km")
    return (
        positions.withColumn("_cube", _grid_cell(lat, lon, cell_km))
        .join(broadcast_if_small(sites_by_cell), "_cube")
        .withColumn("distance_km", great_circle_km(lat, lon, site_lat, site_lon))
        .where(col("distance_km") <= radius_km)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(sort_key).alias("best"))
        .select(*POSITION_COLUMNS, "best.place_id", "best.distance_km")
    )


def _grid_cell(lat: Column, lon: Column, cell_km: float) -> Column:
    lat, lon = radians(lat), radians(lon)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return _cell_id(
        *[floor(coord * (EARTH_RADIUS_KM / cell_km)) for coord in unit_vector]
    )


def _cell_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
