"""Structured Streaming jobs.

Every job runs ``foreachBatch`` over a stream read with a declared schema and
keeps its state in one job folder under the shared folder: the query
checkpoint, the stored results and, for ingest, the offset ledger.  A job can
be run continuously (``trigger={"processingTime": "10 seconds"}``) or as an
incremental drain (``trigger={"availableNow": True}``) that processes what has
arrived and stops; the next run continues from the checkpoint.
"""
