"""eventide: chat, click and app event analytics on Spark DataFrames and Structured Streaming.

Sub-packages:

* ``sources``   readers and parsers for the raw inputs (tables, text lines, JSON feeds, CSV, Avro)
* ``functions`` column expressions shared by the jobs (event time, business day, hashing, text cleaning)
* ``operators`` reusable ``DataFrame -> DataFrame`` building blocks (windows, ranking, prefix scans,
  distinct counts, event sequences, keyword matching, as-of lookups, lateness)
* ``plans``     the analytics jobs composed from the operators, one function per job
* ``sinks``     idempotent batch writers and keyed tables
* ``streaming`` Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
