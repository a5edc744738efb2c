"""Emergency dispatch analytics on Spark.

The package lands, profiles, cleans and reports on emergency dispatch call
records.  Everything is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can push filters into the scan, prune
columns and run partial aggregation before every shuffle.

Sub-packages:

* ``functions``  column expressions: missing-value tests, strict parsers,
  exact half-up rounding, quoted-CSV field splitting.
* ``sources``    readers and writers: tables, delivered CSV lines, landing
  zones, the warehouse table, call messages.
* ``operators``  row operators and aggregations: cleaning, features,
  grouped statistics, duplicates, percentiles, clustering, models.
* ``plans``      the user-facing jobs and reports, each a function of
  ``(spark, data_dir)``.
* ``streaming``  Structured Streaming jobs over the message topic and the
  landing folder.
"""

from dispatchlens.schema import RAW_COLUMNS, CURATED_COLUMNS

__all__ = ["RAW_COLUMNS", "CURATED_COLUMNS"]
