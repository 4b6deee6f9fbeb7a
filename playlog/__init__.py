"""playlog: listening-history analytics on Spark.

Play events ("scrobbles") land as XML feed pages, are loaded into a Parquet star
schema (``activity`` plus the ``artist``, ``album`` and ``image`` dimensions) and
are reported on with plain DataFrame operators: top tracks and artists, newly
discovered artists, time-zone-aware listening clocks, recent-activity feeds and
repeat detection, for one listener or for all of them at once.

Layout:

* ``functions``  column expressions (time arithmetic, labels, cover choice, zones)
* ``sources``    feed parsing, the Parquet store and the JSON report sink
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      runnable jobs over a folder of tables, with default parameters
* ``streaming``  Structured Streaming loads and running aggregates
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
