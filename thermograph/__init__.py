"""Weather-station temperature trends on Spark.

The package turns landed station catalogues, yearly-history API responses and
daily feed deliveries into clean tables, and derives yearly means, ten-row
rolling means, period-to-period warming, rankings and per-station series.

Layout:

* ``functions``  – column expressions (rounding, date parsing, labels).
* ``sources``    – typed readers and decoders for the landed tables.
* ``operators``  – DataFrame-to-DataFrame transformations.
* ``plans``      – jobs over a data folder, the table store and the load job.
* ``streaming``  – Structured Streaming versions of the ingest and serving jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
