"""docferry: turn change-data-capture feeds into search documents with Spark.

The library reads topic messages (or files landed from them), keeps the insert
events, routes each record by the text, image or video it carries, copies media
into a blob store, enriches documents through outside services and delivers
them to per-record search indexes and an output topic.  Every transform is a
DataFrame-to-DataFrame function, so the same code runs as a batch backfill and
inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
