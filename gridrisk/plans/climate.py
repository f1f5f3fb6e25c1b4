"""Climate jobs: grid ingest, merges, domain and cell statistics, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk import functions
from gridrisk.operators import climate, features, spatial
from gridrisk.operators.climate import merge_cells
from gridrisk.session import (fingerprint, fresh_path, path_exists, read_table, remove_path, sized_broadcast,
                              table_path, table_version, work_path)
from gridrisk.sources import store
from gridrisk.sources.grid import GRID_COLUMNS, combine_grids, explode_slabs, ingest_grid, split_slabs


def load_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long grid deliveries (``t2m_cells``), schema-checked, NaN as NULL."""
    return ingest_grid(read_table(spark, tables_dir, "t2m_cells"))


def load_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def load_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_centroids")


def grid_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid row, typed, with NaN temperatures turned into NULL."""
    return load_grid(spark, tables_dir).select(*GRID_COLUMNS)


def grid_scan_slabs(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Array slabs exploded into long rows.

    Slabs whose values don't match their axes are written to the table
    ``quarantine`` instead, by default one under the shared folder.
    """
    slabs = read_table(spark, tables_dir, "t2m_slabs")
    quarantine = quarantine or work_path(spark, "quarantined_slabs", table_version(spark, tables_dir, "t2m_slabs"))
    split_slabs(slabs)[1].write.mode("overwrite").parquet(quarantine)
    return explode_slabs(slabs)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows from both delivery shapes, tagged with their source."""
    return combine_grids(read_table(spark, tables_dir, "t2m_cells"), read_table(spark, tables_dir, "t2m_slabs"))


def merge_deliveries(cells: DataFrame, target: str) -> DataFrame:
    """Merge grid deliveries into the table at ``target``, one row per cell and month, and return that table."""

    def best(rows: DataFrame) -> DataFrame:
        merged = climate.merge_cells(rows, with_delivery=True)
        return merged.select(*GRID_COLUMNS, functions.calendar_year("valid_time").alias("year"))

    dated = cells.select(*GRID_COLUMNS, functions.calendar_year("valid_time").alias("year"))
    return store.upsert(dated, target, best, partition_by=["domain", "year"]).select(*GRID_COLUMNS)


def grid_final_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per domain, month and cell: the best delivery's value, kept as a stored table.

    Later deliveries are merged into the same ``target``; by default it is a
    table under the shared folder that belongs to this state of the deliveries.
    """
    target = target or work_path(spark, "merged_grid", table_version(spark, tables_dir, "t2m_cells"))
    return merge_deliveries(load_grid(spark, tables_dir), target)


def grid_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and month: deliveries of both shapes, preliminary and final ones, and how late the last came."""
    return climate.delivery_audit(read_table(spark, tables_dir, "t2m_cells"), read_table(spark, tables_dir, "t2m_slabs"))


def domain_anomaly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each domain's monthly mean as a departure from that calendar month's mean over all years."""
    return climate.monthly_anomalies(domain_monthly_series(spark, tables_dir))


def domain_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.domain_monthly_series(climate.merge_cells(load_grid(spark, tables_dir)))


def slab_domain_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly domain means of the domains delivered as array slabs."""
    cells = explode_slabs(read_table(spark, tables_dir, "t2m_slabs"))
    return climate.domain_monthly_series(climate.merge_cells(cells))


def domain_yearly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.yearly_domain_features(load_grid(spark, tables_dir))


def yearly_gridded_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = climate.merge_cells(load_grid(spark, tables_dir), cluster_by_year=True)
    return climate.yearly_cell_means(merged)


def calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct months per domain and calendar year."""
    return climate.months_per_year(load_grid(spark, tables_dir))


def grid_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.grid_extent(load_grid(spark, tables_dir))


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored grid rows that carry a temperature, columns unchanged."""
    return climate.drop_missing(read_table(spark, tables_dir, "t2m_cells"))


def kelvin_to_celsius(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = read_table(spark, tables_dir, "t2m_cells")
    return climate.with_celsius(grid).select(
        "domain", "valid_time", "latitude", "longitude", "expver", "received_at", "t2m_c")


def bbox_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.bbox_filter(load_grid(spark, tables_dir), load_centroids(spark, tables_dir))


def centroid_snap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.snap_report(load_grid(spark, tables_dir), load_centroids(spark, tables_dir))


def nearest_grid_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-bounds centroid's nearest cell and that cell's merged monthly series."""
    return features.nearest_cell_series(load_grid(spark, tables_dir), load_centroids(spark, tables_dir))


def local_annual_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = load_grid(spark, tables_dir)
    return features.local_features(grid, load_centroids(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.distinct_keys(load_cases(spark, tables_dir))


def semi_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored centroids whose code occurs in the case reports."""
    return features.case_countries(load_centroids(spark, tables_dir), load_cases(spark, tables_dir))


def join_domain_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = features.distinct_keys(load_cases(spark, tables_dir))
    return features.join_domain_features(keys, features.yearly_domain_features(load_grid(spark, tables_dir)))


def join_local_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = load_cases(spark, tables_dir)
    local = features.local_features(load_grid(spark, tables_dir),
                                    features.case_countries(load_centroids(spark, tables_dir), cases))
    return features.join_local_features(features.distinct_keys(cases), local)


def climate_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of domain and local temperature features per case key."""
    return features.climate_feature_table(
        load_cases(spark, tables_dir), load_grid(spark, tables_dir), load_centroids(spark, tables_dir))


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_coverage(climate_feature_table(spark, tables_dir))


def enrich_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case report with its five climate features (NULL keys match NULL keys)."""
    return features.enrich_cases(load_cases(spark, tables_dir), climate_feature_table(spark, tables_dir))


ETL_OUTPUTS = ("monthly_domain_series", "yearly_domain_features", "climate_features", "yearly_gridded")


def write_climate_outputs(grid: DataFrame, cases: DataFrame, centroids: DataFrame, target: str,
                          scratch: str) -> dict[str, str]:
    """Write the four climate tables under ``target``, replacing earlier ones.

    The deliveries are merged once and the merged cells written to
    ``scratch`` (a fresh folder in shared storage): every output reads that
    table, so the grid is shuffled once and a lost executor recomputes
    nothing upstream of it.  Only centroids of countries in ``cases`` are
    snapped.  Returns the path of each output.
    """
    spark = grid.sparkSession
    merge_cells(grid, cluster_by_year=True).write.mode("overwrite").parquet(scratch)
    merged = spark.read.parquet(scratch)
    paths = {name: f"{target.rstrip('/')}/{name}" for name in ETL_OUTPUTS}

    climate.yearly_cell_means(merged).write.mode("overwrite").parquet(paths["yearly_gridded"])
    climate.domain_monthly_series(merged).write.mode("overwrite").parquet(paths["monthly_domain_series"])
    monthly = spark.read.parquet(paths["monthly_domain_series"])
    climate.domain_yearly_features(monthly).write.mode("overwrite").parquet(paths["yearly_domain_features"])
    yearly = spark.read.parquet(paths["yearly_domain_features"])

    snapped = sized_broadcast(spatial.snap_points(merged, features.case_countries(centroids, cases)).select(
        "domain", "m49", "cell_latitude", "cell_longitude"))
    local = spatial.local_annual_mean(spatial.cell_series(merged, snapped))
    table = features.assemble_features(features.distinct_keys(cases), yearly, local)
    table.write.mode("overwrite").parquet(paths["climate_features"])
    return paths


def climate_etl(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole climate job: write the monthly series, yearly features, feature table and yearly grid.

    Fails before writing anything if the grid or the case table is absent.
    Returns the written feature table.  Outputs go to ``target``, by default
    a folder named after the inputs under the shared folder; a rerun replaces
    them.
    """
    for name in ("t2m_cells", "case_reports", "country_centroids"):
        if not path_exists(spark, table_path(tables_dir, name)):
            raise FileNotFoundError(f"climate job input {name} is absent under {tables_dir}")
    target = target or work_path(spark, "climate_etl", fingerprint(
        *(table_path(tables_dir, t) for t in ("t2m_cells", "case_reports", "country_centroids"))))
    scratch = fresh_path(spark, "merged_grid")
    try:
        paths = write_climate_outputs(load_grid(spark, tables_dir), load_cases(spark, tables_dir),
                                      load_centroids(spark, tables_dir), target, scratch)
    finally:
        remove_path(spark, scratch)
    return spark.read.parquet(paths["climate_features"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.
# Tests run these next to the Spark jobs and compare the rows.
# ---------------------------------------------------------------------------

# Best delivery per cell: final version first, then latest arrival; NaN as NULL.
MERGED_GRID_SQL = """
SELECT domain, valid_time, latitude, longitude,
       CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m, expver, received_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY domain, valid_time, latitude, longitude
           ORDER BY (expver = '0001') DESC, received_at DESC) AS rn
  FROM t2m_cells)
WHERE rn = 1
"""

MONTHLY_DOMAIN_MEANS_SQL = f"""
WITH merged AS ({MERGED_GRID_SQL})
SELECT domain, valid_time, avg(t2m::DOUBLE) AS t2m_k, avg(t2m::DOUBLE) - 273.15 AS t2m_c
FROM merged GROUP BY domain, valid_time
"""

MONTHLY_ANOMALIES_SQL = f"""
WITH monthly AS ({MONTHLY_DOMAIN_MEANS_SQL})
SELECT domain, valid_time, t2m_c, avg(t2m_c) OVER same AS normal_c, t2m_c - avg(t2m_c) OVER same AS anomaly_c
FROM monthly WINDOW same AS (PARTITION BY domain, month(valid_time))
"""

DELIVERY_AUDIT_SQL = """
WITH deliveries AS (
    SELECT domain, valid_time, expver, received_at FROM t2m_cells
    UNION SELECT domain, valid_time, expver, received_at FROM t2m_slabs)
SELECT domain, valid_time, count(*) AS deliveries, count(*) FILTER (expver = '0005') AS preliminary,
       count(*) FILTER (expver = '0001') AS "final", max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(date_trunc('month', valid_time) + INTERVAL 1 MONTH)) / 86400e6 AS days_late
FROM deliveries GROUP BY domain, valid_time
"""

YEARLY_DOMAIN_FEATURES_SQL = f"""
WITH monthly AS ({MONTHLY_DOMAIN_MEANS_SQL})
SELECT domain, year(valid_time)::INT AS year,
       avg(t2m_c) AS climate_t2m_domain_mean_c,
       stddev_samp(t2m_c) AS climate_t2m_domain_std_monthly_c,
       min(t2m_c) AS climate_t2m_domain_min_monthly_c,
       max(t2m_c) AS climate_t2m_domain_max_monthly_c
FROM monthly GROUP BY domain, year(valid_time)
"""

YEARLY_CELL_MEANS_SQL = f"""
WITH merged AS ({MERGED_GRID_SQL})
SELECT domain, year(valid_time)::INT AS year, latitude, longitude, avg(t2m::DOUBLE) - 273.15 AS t2m_c
FROM merged WHERE t2m IS NOT NULL
GROUP BY domain, year(valid_time), latitude, longitude
"""

MONTHS_PER_YEAR_SQL = """
SELECT domain, year(valid_time)::INT AS year, count(DISTINCT valid_time) AS months
FROM t2m_cells GROUP BY domain, year(valid_time)
"""

GRID_EXTENT_SQL = """
SELECT domain, min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max
FROM t2m_cells GROUP BY domain
"""

GRID_ROWS_WITH_VALUE_SQL = """
SELECT * FROM t2m_cells WHERE t2m IS NOT NULL AND NOT isnan(t2m)
"""

GRID_CELSIUS_SQL = """
SELECT domain, valid_time, latitude, longitude, expver, received_at,
       CASE WHEN isnan(t2m) THEN NULL ELSE t2m::DOUBLE - 273.15 END AS t2m_c
FROM t2m_cells
"""

GRID_NAN_AS_NULL_SQL = """
SELECT domain, valid_time, latitude, longitude,
       CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m, expver, received_at
FROM t2m_cells
"""

CENTROIDS_IN_EXTENT_SQL = f"""
WITH extent AS ({GRID_EXTENT_SQL})
SELECT e.domain, c.m49, c.lat, c.lon
FROM extent e JOIN country_centroids c
  ON c.lat BETWEEN e.lat_min AND e.lat_max AND c.lon BETWEEN e.lon_min AND e.lon_max
"""

# Nearest axis value per point and axis: smallest distance, larger value on a tie.
SNAPPED_CENTROIDS_SQL = f"""
WITH inside AS ({CENTROIDS_IN_EXTENT_SQL}),
lats AS (SELECT DISTINCT domain, latitude AS v FROM t2m_cells),
lons AS (SELECT DISTINCT domain, longitude AS v FROM t2m_cells),
snap_lat AS (
  SELECT i.domain, i.m49, arg_min(l.v, [abs(i.lat - l.v), -l.v]) AS cell_latitude
  FROM inside i JOIN lats l USING (domain) GROUP BY i.domain, i.m49),
snap_lon AS (
  SELECT i.domain, i.m49, arg_min(l.v, [abs(i.lon - l.v), -l.v]) AS cell_longitude
  FROM inside i JOIN lons l USING (domain) GROUP BY i.domain, i.m49)
SELECT domain, m49, cell_latitude, cell_longitude
FROM snap_lat JOIN snap_lon USING (domain, m49)
"""

NEAREST_CELL_SERIES_SQL = f"""
WITH merged AS ({MERGED_GRID_SQL}), snapped AS ({SNAPPED_CENTROIDS_SQL})
SELECT s.domain, s.m49, s.cell_latitude, s.cell_longitude, g.valid_time, g.t2m::DOUBLE AS t2m_k
FROM snapped s JOIN merged g
  ON g.domain = s.domain AND g.latitude = s.cell_latitude AND g.longitude = s.cell_longitude
"""

LOCAL_YEARLY_MEANS_SQL = f"""
WITH series AS ({NEAREST_CELL_SERIES_SQL})
SELECT domain, year(valid_time)::INT AS year, m49, avg(t2m_k - 273.15) AS climate_t2m_local_mean_c
FROM series GROUP BY domain, year(valid_time), m49
"""

SNAP_REPORT_SQL = f"""
WITH extent AS ({GRID_EXTENT_SQL}),
inside AS (
  SELECT e.*, c.m49, c.lat, c.lon FROM extent e JOIN country_centroids c
    ON c.lat BETWEEN e.lat_min AND e.lat_max AND c.lon BETWEEN e.lon_min AND e.lon_max),
lats AS (SELECT DISTINCT domain, latitude AS v FROM t2m_cells),
lons AS (SELECT DISTINCT domain, longitude AS v FROM t2m_cells),
lat_nb AS (
  SELECT i.domain, i.m49, max(l.v) FILTER (WHERE l.v <= i.lat) AS lo, min(l.v) FILTER (WHERE l.v >= i.lat) AS hi, any_value(i.lat) AS p
  FROM inside i JOIN lats l USING (domain) GROUP BY i.domain, i.m49),
lon_nb AS (
  SELECT i.domain, i.m49, max(l.v) FILTER (WHERE l.v <= i.lon) AS lo, min(l.v) FILTER (WHERE l.v >= i.lon) AS hi, any_value(i.lon) AS p
  FROM inside i JOIN lons l USING (domain) GROUP BY i.domain, i.m49),
flags AS (
  SELECT i.domain,
         (i.lat = i.lat_min OR i.lat = i.lat_max OR i.lon = i.lon_min OR i.lon = i.lon_max) AS edge,
         ((a.hi - a.p = a.p - a.lo AND a.hi <> a.lo) OR (b.hi - b.p = b.p - b.lo AND b.hi <> b.lo)) AS tie
  FROM inside i JOIN lat_nb a USING (domain, m49) JOIN lon_nb b USING (domain, m49))
SELECT e.domain, count(f.domain) AS in_bounds,
       coalesce(sum(f.edge::INT), 0)::BIGINT AS on_edge, coalesce(sum(f.tie::INT), 0)::BIGINT AS tied
FROM extent e LEFT JOIN flags f USING (domain) GROUP BY e.domain
"""

CASE_KEYS_SQL = """
SELECT DISTINCT domain, DIM_TIME AS year, DIM_GEO_CODE_M49 AS m49 FROM case_reports
"""

CENTROIDS_OF_CASES_SQL = """
SELECT * FROM country_centroids
WHERE m49 IN (SELECT DIM_GEO_CODE_M49 FROM case_reports WHERE DIM_GEO_CODE_M49 IS NOT NULL)
"""

KEYS_WITH_DOMAIN_FEATURES_SQL = f"""
WITH keys AS ({CASE_KEYS_SQL}), yearly AS ({YEARLY_DOMAIN_FEATURES_SQL})
SELECT k.domain, k.year, k.m49, y.climate_t2m_domain_mean_c, y.climate_t2m_domain_std_monthly_c,
       y.climate_t2m_domain_min_monthly_c, y.climate_t2m_domain_max_monthly_c
FROM keys k LEFT JOIN yearly y ON k.domain = y.domain AND k.year = y.year
"""

KEYS_WITH_LOCAL_FEATURE_SQL = f"""
WITH keys AS ({CASE_KEYS_SQL}), local_means AS ({LOCAL_YEARLY_MEANS_SQL})
SELECT k.domain, k.year, k.m49, l.climate_t2m_local_mean_c
FROM keys k LEFT JOIN local_means l ON k.domain = l.domain AND k.year = l.year AND k.m49 = l.m49
"""

CLIMATE_FEATURE_TABLE_SQL = f"""
WITH d AS ({KEYS_WITH_DOMAIN_FEATURES_SQL}), l AS ({KEYS_WITH_LOCAL_FEATURE_SQL})
SELECT d.*, l.climate_t2m_local_mean_c
FROM d JOIN l ON d.domain = l.domain AND d.year IS NOT DISTINCT FROM l.year AND d.m49 IS NOT DISTINCT FROM l.m49
"""

FEATURE_COVERAGE_SQL = f"""
WITH f AS ({CLIMATE_FEATURE_TABLE_SQL})
SELECT domain, count(*) AS feature_rows, count(climate_t2m_domain_mean_c) AS with_domain_mean,
       count(climate_t2m_local_mean_c) AS with_local_mean
FROM f GROUP BY domain
"""

ENRICHED_CASES_SQL = f"""
WITH f AS ({CLIMATE_FEATURE_TABLE_SQL})
SELECT c.*, f.climate_t2m_domain_mean_c, f.climate_t2m_domain_std_monthly_c,
       f.climate_t2m_domain_min_monthly_c, f.climate_t2m_domain_max_monthly_c, f.climate_t2m_local_mean_c
FROM case_reports c LEFT JOIN f
  ON c.domain IS NOT DISTINCT FROM f.domain AND c.DIM_TIME IS NOT DISTINCT FROM f.year
 AND c.DIM_GEO_CODE_M49 IS NOT DISTINCT FROM f.m49
"""

# Slabs unrolled to cells; malformed slabs (shape differs from axes) are skipped.
SLAB_CELLS_SQL = """
WITH good AS (
  SELECT * FROM t2m_slabs
  WHERE t2m IS NOT NULL AND len(t2m) = len(latitude)
    AND list_bool_and(list_transform(t2m, lambda r: r IS NOT NULL AND len(r) = len(longitude)))),
rows_ AS (
  SELECT domain, valid_time, expver, received_at, latitude, longitude,
         unnest(range(len(t2m))) AS i, t2m FROM good),
cells AS (
  SELECT domain, valid_time, expver, received_at, latitude[i + 1] AS lat, longitude, t2m[i + 1] AS r
  FROM rows_),
flat AS (
  SELECT domain, valid_time, expver, received_at, lat, longitude, unnest(range(len(r))) AS j, r FROM cells)
SELECT domain, valid_time, lat::DOUBLE AS latitude, longitude[j + 1]::DOUBLE AS longitude,
       CASE WHEN isnan(r[j + 1]) THEN NULL ELSE r[j + 1] END AS t2m, expver, received_at
FROM flat
"""

SLAB_MONTHLY_DOMAIN_MEANS_SQL = f"""
WITH cells AS ({SLAB_CELLS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain, valid_time, latitude, longitude
                               ORDER BY (expver = '0001') DESC, received_at DESC) AS rn FROM cells)
SELECT domain, valid_time, avg(t2m::DOUBLE) AS t2m_k, avg(t2m::DOUBLE) - 273.15 AS t2m_c
FROM ranked WHERE rn = 1 GROUP BY domain, valid_time
"""

BOTH_GRIDS_SQL = f"""
SELECT *, 'cells' AS source FROM ({GRID_NAN_AS_NULL_SQL})
UNION ALL
SELECT *, 'slabs' AS source FROM ({SLAB_CELLS_SQL})
"""
