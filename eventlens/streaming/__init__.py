"""Streaming jobs.

Spark's event-time watermark moves once per micro-batch, while these jobs define
lateness per record: a record is late when its event time is at or behind the highest
event time of the records that arrived *before* it, minus a delay.  Each micro-batch is
therefore processed in ``foreachBatch`` with batch DataFrame operators: per-record
watermarks come from a parallel prefix maximum seeded with the maximum carried from
earlier batches.

State that must outlive a micro-batch (that carried maximum, open window counts, the
tail of each user's failure run) is written next to the outputs as
``.../<name>/batch=<id>/`` folders.  Batch ``b`` reads the state left by the latest
batch before it and overwrites only its own folders, so a batch that is replayed after a
restart rewrites the same content: nothing is lost or emitted twice.  The stream's own
checkpoint records which input files or offsets each batch covered.
"""
