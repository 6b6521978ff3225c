"""Options of Spark's message-broker source and sink, and streams made from them.

The broker connector is a package of its own that the cluster must have.  Its
records have the columns of the landing table, so the job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.operators.routing import OUTPUT_TOPIC


def source_options(servers: str, topics: list[str] | None = None, pattern: str | None = None,
                   starting_offsets: str = "earliest") -> dict[str, str]:
    """Read the named topics, or all whose name matches ``pattern``.

    ``starting_offsets`` may be one row of ``broker_start_positions``; it must
    then list every partition of the topics.  It counts for a new checkpoint only.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or a pattern")
    subscription = {"subscribe": ",".join(topics)} if topics is not None else {"subscribePattern": pattern}
    return {"kafka.bootstrap.servers": servers, "startingOffsets": starting_offsets, **subscription}


def sink_options(servers: str, topic: str = OUTPUT_TOPIC) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def read_stream(spark: SparkSession, options: dict[str, str], connector: str = "kafka") -> DataFrame:
    """A stream of records for ``docferry.streaming.jobs.start``."""
    return spark.readStream.format(connector).options(**options).load()


def send(messages: DataFrame, options: dict[str, str], connector: str = "kafka") -> None:
    """Send the key, value and headers of ``TopicSink.messages`` to the sink's topic."""
    messages.select("key", "value", "headers").write.format(connector).option("includeHeaders", "true").options(
        **options).save()
