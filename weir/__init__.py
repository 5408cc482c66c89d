"""weir: event-stream operators for Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API, so the same code serves batch tables and, where the
semantics allow, Structured Streaming.  The packages are:

* ``weir.sources``    readers for tables, text files, literal rows, sockets and generators
* ``weir.functions``  column expressions (strict number parsing, word splitting, record text)
                      and user-defined function wrappers
* ``weir.operators``  transforms, routing, partitioning, running aggregates, windows,
                      joins, watermarks and lateness
* ``weir.sinks``      console, text-file, Kafka and JDBC writers
* ``weir.streaming``  restartable stream runners and keyed running totals
* ``weir.plans``      ready-made jobs over the sensor, line, text and mark tables
"""

__version__ = "0.1.0"
