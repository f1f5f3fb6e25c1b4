"""The temperature grid as a long table: typed ingest and array-slab explosion.

A grid is one row per (domain, valid_time, latitude, longitude, delivery) with
a float kelvin value ``t2m``.  Deliveries that arrive as array slabs (one row
per domain, month and delivery holding both axes and a nested value array)
are exploded into the same long shape with two ``posexplode``s, so one
partitioned plan serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.functions import nan_to_null

GRID_COLUMNS = ["domain", "valid_time", "latitude", "longitude", "t2m", "expver", "received_at"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampNTZType, T.TimestampType, T.DateType)


class GridSchemaError(ValueError):
    """The input lacks a grid column or holds one of the wrong type."""


def validate_grid_schema(schema: T.StructType) -> None:
    """Check the grid columns and their types from the schema alone.

    Raises one error naming every missing or mistyped column.  No rows are read.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name in ("domain", "valid_time", "latitude", "longitude", "t2m"):
        if name not in fields:
            problems.append(f"{name} (missing)")
    for name in ("latitude", "longitude", "t2m"):
        if name in fields and not isinstance(fields[name], _NUMERIC):
            problems.append(f"{name} (not numeric: {fields[name].simpleString()})")
    if "valid_time" in fields and not isinstance(fields["valid_time"], _TIME):
        problems.append(f"valid_time (not a time: {fields['valid_time'].simpleString()})")
    if problems:
        raise GridSchemaError("invalid grid columns: " + ", ".join(problems))


def ingest_grid(cells: DataFrame) -> DataFrame:
    """Typed long grid: schema checked, coordinates double, NaN temperatures NULL.

    Repeated rows are kept; the merge of deliveries happens later.
    """
    validate_grid_schema(cells.schema)
    out = cells.select(
        F.col("domain").cast("string").alias("domain"),
        F.col("valid_time").cast("timestamp_ntz").alias("valid_time"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        nan_to_null(F.col("t2m").cast("float")).alias("t2m"),
        *[F.col(c) for c in ("expver", "received_at") if c in cells.columns],
    )
    return out


def _slab_is_well_formed() -> F.Column:
    rows = F.col("t2m")
    return (
        rows.isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.size(rows) == F.size("latitude"))
        & F.forall(rows, lambda r: r.isNotNull() & (F.size(r) == F.size(F.col("longitude"))))
    )


def split_slabs(slabs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate slabs whose value array matches their axes from the rest.

    Returns ``(good, quarantined)``; quarantined slabs produce no cells.
    """
    flagged = slabs.withColumn("_well_formed", _slab_is_well_formed())
    good = flagged.filter(F.col("_well_formed")).drop("_well_formed")
    bad = flagged.filter(~F.col("_well_formed")).drop("_well_formed")
    return good, bad


def explode_slabs(slabs: DataFrame) -> DataFrame:
    """Long grid rows from well-formed slabs: one row per slab and cell.

    ``t2m[i][j]`` lies at ``latitude[i]``, ``longitude[j]``; NaN and NULL
    elements become NULL.  Axis order is kept as stored.
    """
    good, _ = split_slabs(slabs)
    rows = good.select(
        "domain", "valid_time", "expver", "received_at", "latitude", "longitude",
        F.posexplode("t2m").alias("i", "_row"),
    )
    cells = rows.select(
        "domain", "valid_time", "expver", "received_at", "latitude", "longitude", "i",
        F.posexplode("_row").alias("j", "_value"),
    )
    return cells.select(
        F.col("domain").cast("string").alias("domain"),
        F.col("valid_time").cast("timestamp_ntz").alias("valid_time"),
        F.get(F.col("latitude"), F.col("i")).cast("double").alias("latitude"),
        F.get(F.col("longitude"), F.col("j")).cast("double").alias("longitude"),
        nan_to_null(F.col("_value").cast("float")).alias("t2m"),
        F.col("expver"),
        F.col("received_at"),
    )


def combine_grids(cells: DataFrame, slabs: DataFrame) -> DataFrame:
    """Long grid rows of both delivery shapes, matched by name, repeats kept.

    ``source`` tells which shape a row came from ('cells' or 'slabs').
    """
    long_rows = ingest_grid(cells).select(*GRID_COLUMNS).withColumn("source", F.lit("cells"))
    slab_rows = explode_slabs(slabs).select(*GRID_COLUMNS).withColumn("source", F.lit("slabs"))
    return long_rows.unionByName(slab_rows)
