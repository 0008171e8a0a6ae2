"""tessera: spatial analytics on Spark DataFrames.

Geometry is an ordinary struct column (``kind`` plus nested ``parts`` of rings
of ``{x, y}`` points) and every spatial join is an equi-join on grid cells
followed by an exact test, so Catalyst plans scans, joins and aggregations and
Spark scales them with no JVM extension.

Sub-packages:

* ``functions`` - Column expressions: constructors, predicates, measures,
  curve keys and projections.
* ``sources``   - readers and writers (WKT, WKB, GeoJSON, delimited text,
  shapefile, OSM XML, synthetic generators).
* ``operators`` - DataFrame operators: range, kNN, spatial joins,
  aggregations, layouts, rasters, maps and OSM assembly.
* ``plans``     - the jobs: each takes ``(spark, data_dir)`` and returns the
  result DataFrame over the tables in ``data_dir``.
* ``streaming`` - the incremental zone count over an arriving trip feed.
"""

__version__ = "0.1.0"
