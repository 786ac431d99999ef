"""tablecraft: everyday table and stream work expressed as Spark jobs.

The package is organised by what a piece of code touches:

* ``sources``   readers and writers (CSV, JSON, Parquet, JDBC, malformed-record policies)
* ``functions`` column expressions (dates, text, money, arrays, nested structs)
* ``operators`` DataFrame -> DataFrame building blocks (profiling, null handling,
                summaries, windows, upserts, table layout, catalog upkeep)
* ``streaming`` Structured Streaming readers, stateful counts and sinks
* ``plans``     the named jobs over the project's tables; each takes
                ``(spark, data_dir)`` and returns a DataFrame

Transforms never trigger an action, so the same code serves batch and streaming
frames. Jobs that store data write under the session's shared working folder
(see :func:`tablecraft.session.work_dir`).
"""

__version__ = "0.1.0"
