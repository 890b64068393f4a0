"""rxtrends: population-adjusted prescribing trends on Apache Spark.

Monthly practice-level prescribing extracts are rolled up per product and
month, joined to yearly population estimates, and evaluated against many
overlapping drug cohorts in one pass, giving monthly item counts, rates per
1,000 people, seasonal comparisons and data-quality reports.

Subpackages:

* ``functions`` -- column expressions (periods, code hierarchy, liquid rule, rates)
* ``sources``   -- readers for raw extracts, population releases, the file
  catalogue, stored rollups and exported series
* ``operators`` -- DataFrame-to-DataFrame transformations
* ``plans``     -- jobs that write and maintain stored tables (backfill,
  reload, fact table, series store, exports)
* ``streaming`` -- Structured Streaming variants of the ingest jobs
* ``jobs``      -- ready-made jobs over a folder of input tables
"""

__version__ = "0.1.0"
