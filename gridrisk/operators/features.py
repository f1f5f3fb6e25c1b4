"""The climate feature table and its join to the case reports.

Features are keyed by (domain, year, m49), the keys that occur in the case
reports.  Domain features come from the yearly summary of monthly domain
means; the local feature is the yearly mean at the country's nearest cell.
Both right sides are small derived tables (domain-years, and domain-years per
country inside a domain), so they are counted and broadcast; the case reports
are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.operators.climate import YEARLY_FEATURES, domain_monthly_series, domain_yearly_features, merge_cells
from gridrisk.operators.spatial import cell_series, local_annual_mean, snap_points
from gridrisk.session import sized_broadcast

FEATURE_KEYS = ["domain", "year", "m49"]
CASE_KEYS = ["domain", "DIM_TIME", "DIM_GEO_CODE_M49"]
LOCAL_FEATURE = "climate_t2m_local_mean_c"
CLIMATE_FEATURES = [*YEARLY_FEATURES, LOCAL_FEATURE]


def distinct_keys(cases: DataFrame) -> DataFrame:
    """Distinct (domain, year, m49) of the cases; NULL is a key value of its own."""
    return cases.select(
        F.col("domain"), F.col("DIM_TIME").cast("int").alias("year"),
        F.col("DIM_GEO_CODE_M49").cast("int").alias("m49"),
    ).distinct()


def case_countries(centroids: DataFrame, cases: DataFrame) -> DataFrame:
    """Centroids whose code occurs among the cases' non-NULL country codes."""
    codes = cases.select(F.col("DIM_GEO_CODE_M49").cast("int").alias("m49")).filter(F.col("m49").isNotNull()).distinct()
    return centroids.join(codes, "m49", "left_semi")


def join_domain_features(keys: DataFrame, yearly: DataFrame) -> DataFrame:
    """Attach the domain-year features to each key; no match gives NULLs."""
    return keys.join(sized_broadcast(yearly.select("domain", "year", *YEARLY_FEATURES)), ["domain", "year"], "left")


def join_local_features(keys: DataFrame, local: DataFrame) -> DataFrame:
    """Attach the local yearly mean to each key; no match gives NULL."""
    local = local.select("domain", "year", "m49", LOCAL_FEATURE)
    return keys.join(sized_broadcast(local), FEATURE_KEYS, "left").select(*FEATURE_KEYS, LOCAL_FEATURE)


def nearest_cell_series(grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """Merged monthly series at the nearest cell of each centroid inside a domain.

    Only the snapped cells are kept from the raw grid (a broadcast semi-join)
    before deliveries are merged, so this branch shuffles a few rows per
    country instead of the whole grid.
    """
    snapped = sized_broadcast(snap_points(grid, centroids).select("domain", "m49", "cell_latitude", "cell_longitude"))
    cells = snapped.select("domain", F.col("cell_latitude").alias("latitude"),
                           F.col("cell_longitude").alias("longitude")).distinct()
    near_rows = grid.join(sized_broadcast(cells), ["domain", "latitude", "longitude"], "left_semi")
    return cell_series(merge_cells(near_rows), snapped)


def local_features(grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """Yearly local means at the nearest cell of each centroid inside a domain."""
    return local_annual_mean(nearest_cell_series(grid, centroids))


def yearly_domain_features(grid: DataFrame) -> DataFrame:
    """Yearly domain features straight from the raw grid (merge, space, time)."""
    return domain_yearly_features(domain_monthly_series(merge_cells(grid)))


def assemble_features(keys: DataFrame, yearly: DataFrame, local: DataFrame) -> DataFrame:
    """Feature rows for ``keys`` from precomputed yearly and local tables.

    Plain equality on the keys: a NULL year or code matches nothing and gets
    NULL features, while the key row itself is kept.
    """
    out = join_domain_features(keys, yearly)
    local = local.select("domain", "year", "m49", LOCAL_FEATURE)
    return out.join(sized_broadcast(local), FEATURE_KEYS, "left").select(*FEATURE_KEYS, *CLIMATE_FEATURES)


def climate_feature_table(cases: DataFrame, grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row of domain and local features per (domain, year, m49) of the cases."""
    return assemble_features(
        distinct_keys(cases),
        yearly_domain_features(grid),
        local_features(grid, case_countries(centroids, cases)),
    )


def enrich_cases(cases: DataFrame, features: DataFrame,
                 left_on: tuple[str, ...] = tuple(CASE_KEYS),
                 right_on: tuple[str, ...] = tuple(FEATURE_KEYS)) -> DataFrame:
    """Left-join features to every case on differently named keys, NULL = NULL.

    The right keys are dropped, the case columns come first, unchanged.  A
    right column whose name clashes with a case column is an error.  Duplicate
    right keys would multiply case rows, as in any left join.
    """
    extra = [c for c in features.columns if c not in right_on]
    clash = sorted(set(extra) & set(cases.columns))
    if clash:
        raise ValueError(f"feature columns clash with case columns: {clash}")
    right = sized_broadcast(features.select(*[F.col(c).alias(f"_rk_{i}") for i, c in enumerate(right_on)], *extra))
    cond = None
    for i, c in enumerate(left_on):
        term = cases[c].eqNullSafe(right[f"_rk_{i}"])
        cond = term if cond is None else cond & term
    return cases.join(right, cond, "left").select(*[cases[c] for c in cases.columns], *[right[c] for c in extra])


def feature_coverage(features: DataFrame) -> DataFrame:
    """Per domain: feature rows, rows with a domain mean, rows with a local mean."""
    return features.groupBy("domain").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count("climate_t2m_domain_mean_c").alias("with_domain_mean"),
        F.count(LOCAL_FEATURE).alias("with_local_mean"),
    )
