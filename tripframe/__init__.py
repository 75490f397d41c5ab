"""Trip-record analytics on Spark.

The package turns raw taxi trip feeds into typed tables and reports on them:
hourly demand, speed and detours, congestion, zone coverage, routes, tips,
fare correlations and data-quality profiles.  Everything is expressed with the
DataFrame API or Spark SQL so Catalyst plans it and the work is spread across
the cluster.

Layout:

* ``functions`` -- column expressions (durations, calendar parts, distances,
  strict text parsing).
* ``operators`` -- ``DataFrame -> DataFrame`` filters, aggregations, joins and
  rankings.
* ``sources`` -- readers and writers: the Parquet tables, raw feed lines, CSV
  files.
* ``streaming`` -- the same reports kept up to date over streams.
* ``plans`` -- end-to-end jobs that bind a folder of tables to the operators.
"""

from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT

__all__ = ["COORDINATE_LAYOUT", "ZONE_LAYOUT"]
