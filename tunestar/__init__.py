"""tunestar: a Spark-native toolkit that turns raw music-streaming activity logs and a song
catalog into analysis-ready tables.

Layers, from small to large:

* ``functions``  Column expressions (epoch conversion, calendar parts, hash keys, number parsing).
* ``operators``  DataFrame -> DataFrame building blocks (play filter, catalog matching, dense
  numbering, first/last-wins loads, profiling, quality checks).
* ``sources`` / ``sinks``  Readers and writers (JSON, CSV, Parquet, bucketed tables, JDBC).
* ``plans``  Whole queries and batch jobs built from the layers above: star-schema builds in four
  profiles, keyed lookup tables, analytics reports and scheduled loads.
* ``streaming``  Structured Streaming jobs that keep the fact and dimension tables current as new
  log files arrive.
"""

__version__ = "0.1.0"
