"""Spark-native analytics for species-monitoring programmes.

The package turns normalised fieldwork tables (schemes, sites, visits,
samples and observations) and outside deliveries into analysis-ready
DataFrames.  Every public function takes and returns DataFrames; nothing is
collected to the driver.

Sub-packages:

* ``sources``   -- table schemas, readers and writers (Parquet, semicolon text, JDBC, snapshots)
* ``functions`` -- Column expressions: code lists, text repair, dates, geometry
* ``operators`` -- reusable DataFrame operators: ranking, merges, spatial joins
* ``plans``     -- the jobs themselves: extracts, reports, volunteers, sites,
                   deliveries and metadata
* ``streaming`` -- Structured Streaming ingest of deliveries and visits
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
