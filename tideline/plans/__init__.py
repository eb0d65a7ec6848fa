"""Named jobs over the sensor tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily (jobs that
write, stream or size their chunks run those steps first). Where SQL can
state a job's result, a constant ending in ``_SQL`` beside it gives that
result over views named after the tables; the tests compare both.
"""
