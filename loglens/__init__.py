"""loglens: web access-log and text-corpus analytics on Apache Spark.

The package is a set of DataFrame -> DataFrame functions built from Spark's own
SQL, Structured Streaming and MLlib primitives:

* ``loglens.functions`` - column expressions (Common Log Format fields, calendar
  names, word pieces).
* ``loglens.sources`` - table, text-file and message-stream readers and the
  Parquet report sink.
* ``loglens.operators`` - parsing, data-quality checks, reports, top-k, word
  frequency, clustering and sketches.
* ``loglens.plans`` - the runnable jobs; each takes a session and the folder
  holding the input tables.
* ``loglens.streaming`` - the micro-batch log consumers and the file-stream
  parser.
"""

__version__ = "0.1.0"
