"""Detect shopping districts as connected areas of high payment density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from paystrata.functions.amounts import cast_decimals_to_double, count_and_total
from paystrata.functions.fields import hundredths_floor
from paystrata.functions.rules import has_gps_fix
from paystrata.operators.components import with_component_totals
from paystrata.sources.archive import read_archive_records
from paystrata.sources.records import to_typed_payments
from paystrata.workspace import materialize

# Cell IDs are row-major. The stride exceeds the grid width, so neighbours never wrap across rows.
_GRID_ROW_STRIDE = 100_000
_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_ROW_STRIDE - 1,
    _GRID_ROW_STRIDE,
    _GRID_ROW_STRIDE + 1,
]


def find_hotspots(records: DataFrame, min_payments: int = 5) -> DataFrame:
    """Return the dense cells of a 0.01 degree grid, each labelled with its hotspot.

    A hotspot is a connected component of adjacent dense cells, including diagonals, identified by
    its first cell. Requires raw records because cells are derived from the exact coordinate digits.
    """
    cell_columns = {
        "cell_lat": hundredths_floor(col("latitud")),
        "cell_lon": hundredths_floor(col("longitud")),
    }
    dense_cells = materialize(
        to_typed_payments(records.withColumns(cell_columns))
        .where(has_gps_fix())
        .groupBy(*cell_columns)
        .agg(*count_and_total())
        .where(col("n") >= min_payments)
        .withColumn("node", col("cell_lat") * _GRID_ROW_STRIDE + col("cell_lon"))
    )
    edges = (
        dense_cells.select(
            col("node").alias("a"),
            explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step"),
        )
        .select("a", (col("a") + col("step")).alias("b"))
        .join(dense_cells.select(col("node").alias("b")), "b", "left_semi")
    )
    components = with_component_totals(
        dense_cells,
        edges,
        first_cell=F.min(struct(*cell_columns)),
        hotspot_cells=count("*"),
        hotspot_total=F.sum("total"),
    )
    return components.select(
        *cell_columns,
        "n",
        col("first_cell.cell_lat").alias("hotspot_lat"),
        col("first_cell.cell_lon").alias("hotspot_lon"),
        "hotspot_cells",
        "hotspot_total",
    )


def payment_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of dense payment activity, regardless of the city terminals report."""
    return cast_decimals_to_double(find_hotspots(read_archive_records(spark, data_dir)))
