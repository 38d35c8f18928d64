"""skein: text-stream counting and offset-accounted record ingestion on Spark.

The package is organised by what a data team touches:

* ``sources``   -- readers for archived tables and live streams, with declared schemas.
* ``functions`` -- column expressions (tokeniser, byte codecs, epoch-aligned time).
* ``operators`` -- DataFrame -> DataFrame transforms shared by batch and streaming jobs.
* ``plans``     -- ready-made queries over a folder of tables, one function per query.
* ``streaming`` -- Structured Streaming jobs: word counts, ingest with an offset ledger,
  keyed upserts and lifecycle event capture.
"""

__version__ = "0.1.0"
