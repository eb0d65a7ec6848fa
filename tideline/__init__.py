"""tideline: keyed event-stream analytics on Apache Spark.

Operators are plain functions from DataFrame to DataFrame. They take the
names of the key, order and time columns they work on, run the same way on
tables and (where stated) on Structured Streaming inputs, and leave planning,
shuffles and state storage to Spark.

Subpackages:

- ``functions``  column expressions (Java-compatible splitting, hashing, strict
  integer parsing, epoch-aligned window bounds)
- ``sources``    line ingest, topic decoding, text scans, generated tables
- ``operators``  projections, routing, partitioning, running aggregates,
  windows, joins, ranking, watermarks and late data, keyed state
- ``sinks``      hourly file exports, topic records, JDBC, custom writers,
  declared tables and upserts
- ``streaming``  Structured Streaming jobs with checkpoints and restarts
- ``plans``      the named jobs over the sensor tables, one function per job
"""

__version__ = "0.1.0"
