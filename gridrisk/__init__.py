"""gridrisk: climate-informed outbreak analytics on Apache Spark.

The library turns gridded monthly 2 m temperature deliveries into yearly
domain and per-country features, joins them to incidence case reports,
labels and profiles the result, and trains, evaluates, saves and applies
class-weighted random forests.  Every job is a Spark DataFrame plan:

* ``gridrisk.sources``    typed readers and writers (Parquet grid, array slabs,
                          CSV with missing-value tokens, partitioned upserts)
* ``gridrisk.functions``  column expressions (unit conversion, codes, keys)
* ``gridrisk.operators``  DataFrame -> DataFrame building blocks
* ``gridrisk.ml``         split, preprocessing, forest, model bundles
* ``gridrisk.plans``      whole jobs over a folder of tables
* ``gridrisk.streaming``  incremental versions of the grid, case and scoring jobs
"""

__version__ = "0.1.0"
