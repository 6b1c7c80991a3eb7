"""rivulet: keyed text and stream analytics on Spark.

The package turns raw line, record and message tables into word counts,
typed records, per-key rolling aggregates, sharded and encrypted line files,
and keeps the same results up to date on Structured Streaming.

Layout:

* ``functions`` - column expressions (tokenizer, string hash, UTF-16 length,
  integer parsing, text formats) and the legacy line cipher.
* ``sources``   - declared schemas and readers for tables, text folders,
  line streams and message topics; writers for text and topic sinks.
* ``operators`` - DataFrame -> DataFrame operators (word counts, rolling
  aggregates, record parsing, sharding, user functions, iteration).
* ``streaming`` - stateful and stateless streaming jobs with checkpoints.
* ``plans``     - ready jobs of the form ``job(spark, tables_dir)`` that read
  the input tables and return the result DataFrame.
"""

__version__ = "0.1.0"
