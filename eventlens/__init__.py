"""eventlens: event analytics on Spark.

Batch and streaming jobs over an e-commerce behaviour feed, a login log, uploaded text
files and a versioned wide-column cell store, written with the DataFrame, SQL and
Structured Streaming APIs.

Sub-packages:

* ``sources``   - typed readers for the landed tables, text files, Kafka records.
* ``functions`` - column expressions: strict CSV parsing, event time, text rendering.
* ``operators`` - reusable DataFrame -> DataFrame building blocks (sliding windows,
  top-N, arrival-order watermarks, keyed sequences, cell-store resolution).
* ``plans``     - the batch jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - the streaming jobs, restartable from their checkpoints.
"""

__version__ = "0.1.0"
