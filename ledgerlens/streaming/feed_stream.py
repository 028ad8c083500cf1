"""Continuous load of the raw transaction feed into the ledger's append table.

Each micro-batch of feed messages (read in received_at order) is recorded as in a
batch load: the first delivery of each new feed_ref is accepted or rejected by its
fields, all later deliveries are quarantined. The append table passes over a
micro-batch that it has recorded, so a replay after a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.appends import last_posting_id, record_messages
from ledgerlens.sources.tables import TXN_FEED_SCHEMA
from ledgerlens.streaming.store import stream_reader_target


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` as a stream of messages, with its declared schema."""
    reader = spark.readStream.schema(TXN_FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader, target = stream_reader_target(spark, reader, path)
    return reader.parquet(target)


def start_feed_stream(stream: DataFrame, ledger: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start loading ``stream`` into the append table at ``path``; restartable from ``checkpoint``.

    The checkpoint's location also names the stream in the table.
    """
    last_id = last_posting_id(ledger)
    writer = (stream.writeStream
              .foreachBatch(lambda messages, batch: record_messages(messages, last_id, path, checkpoint, batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
