"""paystream: Spark jobs for mobile top-up, shop order and payment logs.

Raw topic records (JSON notifications, space-separated order lines, payment
JSON) become typed tables with a rejects table beside each; province
dictionaries and IP ranges enrich them; metrics are plain DataFrame
definitions that run as batch queries or inside Structured Streaming jobs
with replay-safe sinks.

Layout:

* ``functions``  column expressions (JSON text fields, decimals, IPv4, rounding)
* ``sources``    envelope tables, dimension files, saved positions, topic landing
* ``operators``  parsing, classification, enrichment, metrics, ranking, data quality
* ``sinks``      key-value store table, snapshots, JDBC append, landing merge
* ``streaming``  the three streaming jobs and the stream building blocks
* ``plans``      one function per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
