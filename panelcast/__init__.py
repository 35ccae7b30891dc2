"""panelcast: daily incident panels and next-day forecasts as Spark DataFrame jobs.

The library turns a table of located, timestamped incidents into gap-free daily
series per area, fills missing areas by point-in-polygon against zone
boundaries, cuts the series into look-back windows with time-ordered splits and
per-series scaling, fits a next-day model with MLlib, scores it against the
naive "tomorrow equals today" forecast, keeps a run table with derived stages,
and forecasts many days ahead.

Layout:

* ``sources``   -- declared schemas, table readers, GeoJSON, versioned table writes
* ``functions`` -- column expressions (dates, coordinates, geometry, keys, arrays)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- named jobs taking ``(spark, data_dir)`` that compose operators
* ``streaming`` -- Structured Streaming jobs over the incident feed
"""

__version__ = "0.1.0"
