"""Ready-made jobs over the sensor, line, text and mark tables.

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the folder
holding the tables.  Where plain SQL can state a job's result, the module defines the
statement as a ``*_SQL`` constant beside the job; it is written for DuckDB over the
same tables registered as views under their names, and the tests compare the two.
"""
