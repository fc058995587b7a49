"""Subscriber mart: Spark jobs that keep a telecom subscriber and campaign mart up to date.

The package checks which datasets have new or late data, lands daily snapshots and CSV
feeds idempotently, combines them with recharges, campaign responses, scores and offers,
tracks churn, status history and plan changes, and publishes a per-segment subscriber mart
with dated backups.

Layout:

* ``functions``  column expressions (dates, text, file names, checksums)
* ``sources``    reading and writing tables, CSV feeds, JDBC, archives and backups
* ``operators``  DataFrame -> DataFrame transformations
* ``streaming``  Structured Streaming ingests and incremental loads
* ``plans``      jobs over the source tables, each a function of ``(spark, root)``
"""

__all__ = ["SEGMENTS"]

# The three market segments of the mart, in the order reports list them.
SEGMENTS = ("FIXED", "POSTPAID", "PREPAID")
