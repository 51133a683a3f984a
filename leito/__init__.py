"""Spark-native analytics for public hospital-admission records.

The package lands monthly admission files into a Parquet table partitioned by
year and state, stages and enriches every admission (typed measures, cost per
day, length-of-stay category, diagnosis chapter), aggregates the stay, cost and
mortality marts, ranks them for the dashboard and reports on data quality.

Sub-packages:

* ``leito.functions`` - column expressions (strict casts, rounding, file names,
  the chapter lookup).
* ``leito.sources`` - readers and writers: table catalog, landing directory,
  archive decoding, the partitioned admission table, mart storage.
* ``leito.operators`` - ``DataFrame -> DataFrame`` transformations: staging,
  enrichment, marts, rankings, quality checks, summaries, audits and
  distribution statistics.
* ``leito.plans`` - end-to-end jobs composed from the operators (ingestion,
  refresh, incremental marts) and one entry point per named query.
* ``leito.streaming`` - the same landing and marts as Structured Streaming jobs.
"""

__version__ = "0.1.0"
