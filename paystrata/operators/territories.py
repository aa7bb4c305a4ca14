"""Spatial joins from positions to territories, by bounding box or by polygon.

A range join alone would compare every position with every territory. Boxes are therefore
indexed by the grid cells they intersect, and polygon edges by the latitude bands they span,
which makes both lookups equi-joins. If several territories match, the one with the smallest
bounding box is chosen, with ties broken by the lowest ``box_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat,
    explode,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from paystrata.functions.geometry import degrees_to_edge, ray_crosses_edge, is_finite
from paystrata.operators.lookup import broadcast_if_small
from paystrata.schemas import POSITION_COLUMNS

# A position within this many degrees of a border counts as inside.
BORDER_TOLERANCE = 1e-9

_CELL_DEGREES = 3
_BAND_DEGREES = 0.25
_BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def with_box_country(payments: DataFrame, territories: DataFrame) -> DataFrame:
    """Add ``box_id`` and ``pais`` of the bounding box containing each payment, bounds inclusive.

    Both are null if the position is missing or no box matches. ``payments`` may be a streaming
    DataFrame and is not shuffled.
    """
    boxes = sort_array(collect_list("_box")).alias("_boxes")
    boxes_by_cell = broadcast_if_small(
        _index_boxes_by_cell(territories).groupBy("_cell").agg(boxes)
    )
    return (
        payments.withColumn("_cell", _position_cell_id())
        .join(boxes_by_cell, "_cell", "left")
        .withColumn("_box", get(F.filter("_boxes", _box_contains_position), 0))
        .select(*payments.columns, "_box.box_id", "_box.pais")
    )


def lookup_countries_by_polygon(
    positions: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return ``box_id`` and ``pais`` for each distinct position inside a territory's polygon.

    The point-in-polygon test uses the even-odd rule, so ``positions`` must be deduplicated.
    The territory's bounding box must also contain the position.
    """
    lat, lon = col("latitud"), col("longitud")
    south, north = col("south"), col("north")
    candidates = (
        positions.withColumn("_cell", _position_cell_id())
        .join(broadcast_if_small(_index_boxes_by_cell(territories)), "_cell")
        .where(_box_contains_position(col("_box")))
        .select(
            *POSITION_COLUMNS,
            "_box.*",
            _grid_index(lat, 90, _BAND_DEGREES).alias("_band")
        )
    )
    return (
        candidates.join(
            broadcast_if_small(_index_edges_by_band(territories)), ["box_id", "_band"]
        )
        .groupBy(*POSITION_COLUMNS, "area", "box_id", "pais")
        .agg(
            bit_xor(ray_crosses_edge(lat, lon, south, north).cast("int")).alias(
                "odd_crossings"
            ),
            F.min(degrees_to_edge(lat, lon, south, north)).alias("to_border"),
        )
        .where((col("odd_crossings") == 1) | (col("to_border") <= BORDER_TOLERANCE))
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(struct("area", "box_id", "pais")).alias("best"))
        .select(*POSITION_COLUMNS, "best.box_id", "best.pais")
    )


def _index_boxes_by_cell(territories: DataFrame) -> DataFrame:
    """Return one row per bounding box and intersecting grid cell. ``_box`` sorts by precedence."""
    lat_min, lat_max, lon_min, lon_max = map(col, _BOUNDS)
    is_valid_box = (
        forall(array(*_BOUNDS), is_finite) & (lat_min <= lat_max) & (lon_min <= lon_max)
    )
    area = ((lat_max - lat_min) * (lon_max - lon_min)).alias("area")
    return (
        territories.where(is_valid_box)
        .withColumn("_row", _explode_grid_indices(lat_min, lat_max, 90, _CELL_DEGREES))
        .withColumn(
            "_column", _explode_grid_indices(lon_min, lon_max, 180, _CELL_DEGREES)
        )
        .select(
            _cell_id(col("_row"), col("_column")).alias("_cell"),
            struct(area, "box_id", "pais", *_BOUNDS).alias("_box"),
        )
    )


def _index_edges_by_band(territories: DataFrame) -> DataFrame:
    """Return one row per edge of a valid polygon and latitude band it spans, within tolerance."""
    ring = col("outline")
    is_valid_ring = (size(ring) >= 3) & forall(
        ring, lambda v: is_finite(v.lat) & is_finite(v.lon)
    )
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    # Orient edges south to north so that the ring's winding order cannot affect rounding.
    edges = zip_with(
        ring,
        next_vertices,
        lambda a, b: struct(least(a, b).alias("south"), greatest(a, b).alias("north")),
    )
    lat_min = col("south.lat") - BORDER_TOLERANCE
    lat_max = col("north.lat") + BORDER_TOLERANCE
    return (
        territories.where(is_valid_ring)
        .select("box_id", inline(edges))
        .withColumn("_band", _explode_grid_indices(lat_min, lat_max, 90, _BAND_DEGREES))
    )


def _box_contains_position(box: Column) -> Column:
    within_latitudes = col("latitud").between(box.lat_min, box.lat_max)
    return within_latitudes & col("longitud").between(box.lon_min, box.lon_max)


def _position_cell_id() -> Column:
    row = _grid_index(col("latitud"), 90, _CELL_DEGREES)
    return _cell_id(row, _grid_index(col("longitud"), 180, _CELL_DEGREES))


def _cell_id(row: Column, column: Column) -> Column:
    return row * (360 // _CELL_DEGREES + 1) + column


def _grid_index(degrees: Column, limit: int, step: float) -> Column:
    """Clamp a coordinate to ``[-limit, limit]`` and return its index in bins of width ``step``."""
    clamped = (
        when(degrees < -limit, -limit).when(degrees > limit, limit).otherwise(degrees)
    )
    return floor((clamped + limit) / step)


def _explode_grid_indices(low: Column, high: Column, limit: int, step: float) -> Column:
    return explode(
        sequence(_grid_index(low, limit, step), _grid_index(high, limit, step))
    )
