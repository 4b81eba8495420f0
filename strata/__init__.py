"""strata: a Spark-native medallion pipeline for a video-game catalog.

Raw landing records (JSON, CSV, JDBC, Parquet) are loaded into bronze, refined
into one current row per key in silver, and published as gold marts.  Every
step is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters into
the scans and chooses join strategies from table statistics.

Sub-packages:

* ``sources``   - readers for landing data (tables, JSON, CSV, JDBC, file drops)
* ``sinks``     - writers: append with load stamps, keep-latest merge, catalog
* ``operators`` - reusable DataFrame operators (current rows, bridges, graphs,
  sketches, similarity)
* ``functions`` - column expressions (epoch text, rounding, keys, names)
* ``plans``     - the jobs: silver refinements, gold marts, analytics
* ``streaming`` - Structured Streaming ingestion and state
"""

__all__ = ["session", "tables"]
