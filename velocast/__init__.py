"""velocast: bike-share and weather analytics as Spark DataFrame jobs.

The package turns three raw inputs into analysis tables:

* ``station_snapshots`` - bike-station snapshots landed from a JSON export;
* ``synop_lines`` - the text lines of monthly weather-observation files;
* ``calendar_pages`` - fetched monthly weather-calendar web pages.

Layout:

* :mod:`velocast.functions` - ``Column -> Column`` expressions (time parsing,
  text repair, unit conversion, HTML extraction, geodesy);
* :mod:`velocast.sources` - readers and writers (Parquet, JSON lines,
  semicolon CSV, observation-file lines);
* :mod:`velocast.operators` - reusable ``DataFrame -> DataFrame`` operators
  (deduplication, skew-safe sequence operators, spatial search, sampling,
  least squares, k-means);
* :mod:`velocast.plans` - the named batch jobs; each takes
  ``(spark, data_dir)`` and returns its result as a DataFrame;
* :mod:`velocast.streaming` - Structured Streaming versions of the feed jobs.

The caller owns the SparkSession.  Everything is expressed with built-in
Spark SQL functions so that Catalyst can prune columns, push filters into
the Parquet scan and keep whole-stage code generation intact.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
