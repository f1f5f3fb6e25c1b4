"""The country dimension: codes matched to centroid points.

Both inputs are fixed-size reference lists, but the operators stay plain
joins and aggregates so they work for any size.  "First match" follows the
order rows are stored in, read from Parquet's row-index metadata rather than
from an assumed physical order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions import parse_m49


def with_storage_order(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: (file path, row index) of each row as stored."""
    return df.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def code_point_join(iso_codes: DataFrame, points: DataFrame) -> DataFrame:
    """Every (code, point) pair with ``alpha_2`` = ``ISO``, compared exactly, NULL = NULL."""
    joined = iso_codes.join(points, iso_codes["alpha_2"].eqNullSafe(points["ISO"]), "inner")
    return joined.select(
        iso_codes["alpha_2"].alias("iso2"), iso_codes["country_code"], iso_codes["name"],
        points["latitude"].cast("double").alias("latitude"), points["longitude"].cast("double").alias("longitude"))


def normalize_codes(iso_codes: DataFrame) -> DataFrame:
    """Each code row with its integer M49 value; a non-digit code fails the query."""
    return iso_codes.select("name", "country_code", parse_m49("country_code").alias("m49"))


def build_centroid_dimension(iso_codes: DataFrame, points: DataFrame) -> DataFrame:
    """(m49, lat, lon, name): one row per code, first match in storage order.

    ``iso_codes`` and ``points`` must be Parquet scans (their row-index
    metadata gives the storage order).
    """
    iso = with_storage_order(iso_codes, "_iso_order")
    pts = with_storage_order(points, "_pt_order")
    pairs = iso.join(pts, iso["alpha_2"].eqNullSafe(pts["ISO"]), "inner").select(
        parse_m49(iso["country_code"]).alias("m49"),
        F.struct(pts["latitude"].cast("double").alias("lat"), pts["longitude"].cast("double").alias("lon"),
                 iso["name"].alias("name")).alias("_value"),
        F.struct(iso["_iso_order"], pts["_pt_order"]).alias("_order"),
    )
    first = pairs.groupBy("m49").agg(F.min_by("_value", "_order").alias("_value"))
    return first.select("m49", "_value.lat", "_value.lon", "_value.name")
