"""fennec: batch and streaming analytics jobs on Apache Spark.

Subpackages:

* ``functions`` - Column expressions (number parsing, log parsing, labels).
* ``sources`` - readers for text, whole files, CSV, delimited text, Parquet and tables.
* ``operators`` - DataFrame transforms: summaries, rankings, sampling, sinks, sessions, models.
* ``plans`` - end-to-end jobs per domain (web logs, app catalog, creatures, charging, files).
* ``streaming`` - Structured Streaming versions of the jobs that run continuously.
"""
