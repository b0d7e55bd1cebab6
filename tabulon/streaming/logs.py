"""Logs that a stream appends to, with each key once.

Spark's file sink records which files a micro-batch has written, so that a batch that is repeated after a failure adds nothing. The keys
logged so far are kept as the stream's state, one small entry each; rows may arrive in any order and however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_once(stream: DataFrame, key: str, log_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append all rows that have arrived and whose key isn't logged yet; returns the whole log.

    Called again with the same folders, it goes on after the last finished batch. Earlier entries are never touched. Of
    rows with the same key, one is logged.
    """
    writer = stream.dropDuplicates([key]).writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start(log_dir).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(log_dir)
